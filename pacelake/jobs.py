"""Runnable jobs: each reads the tables below a data folder and returns its result DataFrame.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet dataset per table
(``activity_days.parquet``, ``landing_files.parquet``, ``loaded_days.parquet``).  Jobs with side
outputs (tables, archives, CSV exports) write them into a fresh run folder below the session's
checkpoint directory and return what they wrote, read back.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pacelake.operators.records import filter_since, with_parsed_date
from pacelake.plans import daily, loads, people, summaries
from pacelake.schemas import ACTIVITY_DAYS_SCHEMA, DELTAS_SCHEMA, MINUTE_COLUMNS, TARGET_SCHEMA
from pacelake.sinks import files as sink_files
from pacelake.sinks.target import ParquetTarget
from pacelake.sources import delimited, exports, inferred
from pacelake.sources.files import select_files
from pacelake.workspace import run_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def activity_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat daily-records table with its declared schema."""
    df = read_table(spark, data_dir, "activity_days")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in ACTIVITY_DAYS_SCHEMA.fields])


def loaded_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse target table in its declared column order."""
    df = read_table(spark, data_dir, "loaded_days")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in TARGET_SCHEMA.fields])


# --- daily records ---------------------------------------------------------------------------


def daily_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: each person's daily steps, distance and calories with the change since their previous day."""
    return daily.daily_deltas(activity_days(spark, data_dir))


def activity_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each day's tracked minutes at each activity level, per person and day."""
    return summaries.activity_shares(activity_days(spark, data_dir))


def activity_shares_unfilled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity-level percentages with missing values kept as nulls."""
    return summaries.activity_shares_unfilled(activity_days(spark, data_dir))


def entity_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's average daily steps, distance and calories, rounded to three decimals."""
    return summaries.entity_averages(activity_days(spark, data_dir))


def entity_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """People ranked by rounded average daily steps, most first."""
    return summaries.entity_leaderboard(activity_days(spark, data_dir))


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct date text, the day it denotes under the month/day/year rule, and its row count."""
    return summaries.date_texts(activity_days(spark, data_dir))


def weekly_activity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's total steps, distance, calories and minutes per activity level in each ISO week."""
    return summaries.weekly_activity_totals(activity_days(spark, data_dir))


def metric_deltas(spark: SparkSession, data_dir: str, metrics: Sequence[str] = tuple(MINUTE_COLUMNS)) -> DataFrame:
    """Changes of any numeric columns since each person's previous day, by default the minutes per activity level.

    Each person's averages of the same columns are written to a run folder.
    """
    records = activity_days(spark, data_dir)
    averages = summaries.metric_averages(records, {m: f"Average{m}" for m in metrics})
    averages.write.parquet(run_folder(spark, "metric-averages"))
    return daily.metric_deltas(with_parsed_date(records), metrics=list(metrics))


def current_daily_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One valid record per person and day: the one that arrived last."""
    return people.current_daily_records(activity_days(spark, data_dir))


def tracking_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stretches of days for which a person sent no record."""
    return people.tracking_gaps(activity_days(spark, data_dir))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the people who began reporting in the same week, how many still report in each later week."""
    return people.weekly_retention(activity_days(spark, data_dir))


def tracker_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day, how many of the people being tracked sent no record."""
    return people.tracker_outages(activity_days(spark, data_dir))


def unusual_step_days(spark: SparkSession, data_dir: str, factor: int = 3) -> DataFrame:
    """Days on which a person walked far more or far less than usual in the four weeks before."""
    return people.unusual_step_days(activity_days(spark, data_dir), factor)


def active_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many people were active in the week and the four weeks up to each day.

    The daily summaries are written to a run folder; :func:`people.people_between` counts any range from them.
    """
    out = run_folder(spark, "daily-people")
    people.daily_people(activity_days(spark, data_dir)).write.parquet(out)
    return people.active_people(spark.read.parquet(out))


def approx_step_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily approximate median and 90th percentile of steps."""
    return summaries.approx_step_percentiles(activity_days(spark, data_dir))


def approx_entities_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily record count and approximate number of distinct people."""
    return summaries.approx_entities_per_day(activity_days(spark, data_dir))


# --- warehouse target ------------------------------------------------------------------------


def scan_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse target read back in its declared column order and types."""
    return loaded_days(spark, data_dir)


def high_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest loaded day: where the next load starts."""
    return summaries.high_watermark(loaded_days(spark, data_dir))


def target_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-person averages over the warehouse target, most steps first."""
    return summaries.target_leaderboard(loaded_days(spark, data_dir))


def entity_trend(spark: SparkSession, data_dir: str, entity_id: str | None = None) -> DataFrame:
    """One person's calorie and distance series from the target; by default the smallest id."""
    target = loaded_days(spark, data_dir)
    if entity_id is None:
        entity_id = summaries.smallest_id(target)
    return summaries.entity_trend(target, entity_id)


def entity_trend_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every person's calorie and distance series from the target, written as a table kept by person.

    Rows are range-partitioned and sorted by person and date, so reading a few persons skips all
    other files and row groups by their statistics, and a person with many rows spans several files.
    """
    out = run_folder(spark, "trends")
    series = loaded_days(spark, data_dir).select(
        "id", "dateFor", "Calories", "CaloriesDiff", "TotalDistance", "TotalDistanceDiff"
    )
    series.repartitionByRange("id", "dateFor").sortWithinPartitions("id", "dateFor").write.parquet(out)
    return spark.read.parquet(out)


# DuckDB SQL stating the series of every person.
ALL_TRENDS_SQL = "SELECT id, dateFor, Calories, CaloriesDiff, TotalDistance, TotalDistanceDiff FROM loaded_days"


# --- landed files ----------------------------------------------------------------------------


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed file tree as (path, length, content, modified_at), as a file listing gives it."""
    return read_table(spark, data_dir, "landing_files").select("path", "length", "content", "modified_at")


def scan_json_array(spark: SparkSession, data_dir: str, lossy: bool = False) -> DataFrame:
    """One typed row per element of every landed JSON array file; unreadable files are rejected whole.

    Writes the rows as a Parquet table and the rejected files as a report in a run folder.
    """
    out = run_folder(spark, "scan-json")
    # Documents are decoded and parsed once; both outputs are read from the staged documents.
    exports.scanned_documents(select_files(landed_files(spark, data_dir), suffix=".json"), lossy).write.parquet(
        f"{out}/documents"
    )
    records, rejected = exports.split_documents(spark.read.parquet(f"{out}/documents"))
    records.write.parquet(f"{out}/records")
    rejected.write.parquet(f"{out}/rejected")
    return spark.read.parquet(f"{out}/records")


def scan_json_lossy(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`scan_json_array`, after dropping invalid UTF-8 bytes from each file."""
    return scan_json_array(spark, data_dir, lossy=True)


def validate_export_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export document: invalid bytes or not, readable or not, bad dates or not, record counts."""
    return exports.document_report(loads.export_files(landed_files(spark, data_dir)))


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every staged CSV batch, fields matched by header name; fails when there is none."""
    staged = loads.staging_files(landed_files(spark, data_dir))
    if staged.isEmpty():
        raise FileNotFoundError("no staged CSV batch under staging/")
    return delimited.staged_records(staged)


def scan_inferred_schema(
    spark: SparkSession, data_dir: str, schemas: dict[str, T.StructType] | None = None
) -> DataFrame:
    """Every field of the landed JSON exports and staged CSV batches: its type, its files and its values.

    Each format's records are written as one table with these columns.  ``schemas`` gives the columns
    instead for the formats it names (``json``, ``csv``); the report then holds those columns and types.
    Also writes the rejected files, and how many values did not fit a given column.
    """
    files, out = landed_files(spark, data_dir), run_folder(spark, "scan-inferred")
    docs = inferred.json_documents(select_files(files, suffix=".json")).unionByName(
        inferred.csv_documents(loads.staging_files(files))
    )
    docs.write.parquet(f"{out}/documents")
    docs = spark.read.parquet(f"{out}/documents")
    docs.where(F.col("reason").isNotNull()).select("path", "reason").write.parquet(f"{out}/rejected")
    inferred.found_fields(docs).write.parquet(f"{out}/found")
    found = spark.read.parquet(f"{out}/found")
    for file_format in ("json", "csv"):
        given = (schemas or {}).get(file_format)
        schema = given or inferred.inferred_schema(found, file_format)
        if schema.fields:
            misfits = inferred.write_table(spark, f"{out}/documents", file_format, schema, f"{out}/{file_format}")
            misfits.write.parquet(f"{out}/misfits/{file_format}")
        if given:
            columns = spark.createDataFrame(
                [(file_format, f.name, f.dataType.simpleString()) for f in given.fields], "format string, field string, type string"
            )
            counts = columns.join(found.drop("type"), ["format", "field"], "left").fillna(0, ["files", "filled"])
            found = found.where(F.col("format") != file_format).unionByName(counts)
    return found


def extract_since_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every accepted export record dated on or after the target's watermark as one CSV batch.

    Writes nothing when no record qualifies.  Rejected files are reported next to the batch.
    """
    watermark = summaries.watermark_value(loaded_days(spark, data_dir))
    records, rejected = loads.staged_export_records(spark, landed_files(spark, data_dir))
    batch = filter_since(with_parsed_date(records), "dateFor", watermark).select(*exports.RECORD_COLUMNS[:-1])
    out = run_folder(spark, "extract")
    if not rejected.isEmpty():
        rejected.write.parquet(f"{out}/rejected")
    if batch.isEmpty():
        return spark.createDataFrame([], batch.schema)
    sink_files.write_csv(batch, f"{out}/batch")
    return sink_files.read_csv(spark, f"{out}/batch", batch.schema)


def full_rebuild_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a target from all export records at once, each person's changes over the full history."""
    target = ParquetTarget(spark, run_folder(spark, "rebuilt-target"))
    result = loads.full_rebuild(spark, landed_files(spark, data_dir), target)
    result.rejected.write.parquet(run_folder(spark, "rebuild-rejected"))
    return result.appended


def reconcile_target_with_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person-days where the incrementally loaded target differs from a full rebuild of the same history."""
    target = loaded_days(spark, data_dir)
    watermark = summaries.watermark_value(target)
    records, _ = loads.staged_export_records(spark, landed_files(spark, data_dir))
    rebuilt = loads.full_rebuild_rows(records).where(F.col("dateFor") <= F.lit(watermark))
    return loads.reconcile(target, rebuilt)


def backup_restore_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up all of the target as results files, and fill a new target from those files alone."""
    out = run_folder(spark, "backup")
    backup = loads.backup_target(loaded_days(spark, data_dir), f"{out}/backups", ARCHIVE_RUN_TIME)
    return loads.restore_target(spark, backup, ParquetTarget(spark, f"{out}/target"), out)


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per archived load: accepted or not, rows, persons and date range it appended."""
    return loads.load_history(landed_files(spark, data_dir))


def late_records_skipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export records the global watermark keeps out of the target for good."""
    target = loaded_days(spark, data_dir)
    watermark = summaries.watermark_value(target)
    records, _ = loads.staged_export_records(spark, landed_files(spark, data_dir))
    return loads.late_records_skipped(records, target, watermark)


def compare_exports_with_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted export record beside the person's last loaded row from an earlier day."""
    records, rejected = loads.staged_export_records(spark, landed_files(spark, data_dir))
    rejected.write.parquet(run_folder(spark, "compare-rejected"))
    return loads.beside_last_loaded(with_parsed_date(records), loaded_days(spark, data_dir))


def staged_csv_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transform on its own: per-person changes of each staged CSV batch, written as one results CSV per source path.

    The files have the eight columns that loads read by position.
    """
    staged = loads.staging_files(landed_files(spark, data_dir))
    if staged.isEmpty():
        raise FileNotFoundError("no staged CSV batch under staging/")
    deltas = loads.staged_batch_deltas(staged)
    out = run_folder(spark, "staged-results")
    results = loads.to_target_rows(deltas.drop("path")).columns
    by_file = deltas.withColumnRenamed("path", "batch").select(*[F.col("Id" if c == "id" else c) for c in results], "batch")
    by_file.write.partitionBy("batch").options(header="true", dateFormat="yyyy-MM-dd").csv(out)
    return deltas


# --- daily records with side outputs ---------------------------------------------------------


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split daily records into loadable rows and a quarantine of rows with a missing or malformed date.

    Writes both tables to a run folder and returns the quarantine with its reasons.
    """
    clean, quarantined = summaries.split_by_date_validity(activity_days(spark, data_dir))
    out = run_folder(spark, "quarantine")
    clean.write.parquet(f"{out}/clean")
    quarantined.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


# DuckDB SQL stating that a CSV round trip returns the records unchanged.
RECORDS_SQL = "SELECT * FROM activity_days"


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the daily records as a headered CSV folder (overwriting it) and read it back."""
    out = run_folder(spark, "records-csv")
    records = activity_days(spark, data_dir)
    sink_files.write_csv(records, out)
    return sink_files.read_csv(spark, out, ACTIVITY_DAYS_SCHEMA)


ARCHIVE_RUN_TIME = datetime.datetime(2016, 5, 13, 18, 0, 0)


def archive_batch(spark: SparkSession, data_dir: str, run_time: datetime.datetime = ARCHIVE_RUN_TIME) -> DataFrame:
    """Archive the daily changes under a run-stamped folder that is never overwritten, and read it back."""
    root = run_folder(spark, "archive")
    path = sink_files.archive_batch(daily_deltas(spark, data_dir), root, run_time)
    return sink_files.read_csv(spark, path, DELTAS_SCHEMA)


def deltas_and_shares_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exploration export: a CSV of daily changes and a CSV of activity-level percentages per raw record."""
    records = activity_days(spark, data_dir)
    out = run_folder(spark, "exploration")
    sink_files.write_csv(daily.daily_deltas(records), f"{out}/deltas")
    shares = summaries.raw_shares_filled(records)
    sink_files.write_csv(shares, f"{out}/shares")
    return sink_files.read_csv(spark, f"{out}/shares", shares.schema)
