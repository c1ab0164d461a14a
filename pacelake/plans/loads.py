"""Loading the warehouse target from exports, staged batches and archives.

The target holds one row per person-day load with the day's metrics and their changes.  A load
resolves the target's watermark (its latest date) to a literal first, computes the batch, writes
it to a run-stamped archive, and appends the archive: the batch is computed once, the append
reads a fixed set of files, and an interrupted load can be replayed from its archive.

Changes are taken within the batch, which starts on the watermark day itself as context; rows on
that day are not appended again.  So a person with no row on the watermark day starts from 0 in
the next load, exactly as a daily incremental job behaves, and a full rebuild can differ from the
incremental history on such rows.
"""

from __future__ import annotations

import datetime
import re
import uuid
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pacelake.operators.records import filter_after, filter_since, with_parsed_date
from pacelake.plans.daily import metric_deltas
from pacelake.plans.summaries import split_by_date_validity
from pacelake.schemas import DEFAULT_START_DATE, DELTA_METRICS, TARGET_COLUMNS, TARGET_SCHEMA
from pacelake.sinks.files import archive_batch, archive_name, exists, is_complete, mark, names_in, read_csv, write_csv
from pacelake.sinks.target import as_target_rows
from pacelake.sources.delimited import positional_results, staged_records
from pacelake.sources.exports import decode_documents, parse_documents, typed_records
from pacelake.sources.files import read_file_tree, select_files
from pacelake.workspace import run_folder

EXPORTS_PREFIX = "exports/activity/"
STAGING_PREFIX = "staging/"
# Archived results: landed files results/results_YYYYMMDD_HHMMSS.csv, and the part files of the
# archive folders this library writes, results_YYYYMMDD_HHMMSS/part-*.csv.
LANDED_PATTERN = r"^results/results_[0-9]{8}_[0-9]{6}\.csv\z"
ARCHIVE_PATTERN = (
    r"^(results/results_[0-9]{8}_[0-9]{6}\.csv|(.*/)?results_[0-9]{8}_[0-9]{6}/part-[^/]*\.csv)\z"
)


@dataclass
class LoadResult:
    """What a load appended (read back from its archive), the files it rejected, and the archive path."""

    appended: DataFrame
    rejected: DataFrame
    watermark: datetime.date
    archive: str | None


def staged_export_records(spark: SparkSession, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, rejected) of accepted export documents, parsed once and staged as a table.

    Every later step of a load (the emptiness check, range sampling, the batch itself) then reads
    the staged rows instead of decoding and parsing the documents again.
    """
    docs = parse_documents(decode_documents(export_files(files), lossy=True)).select("path", "status", "elements")
    staged = _stage(spark, docs, run_folder(spark, "export-documents"), "documents")
    records = typed_records(staged.where(F.col("status") == "ok"))
    rejected = staged.where(F.col("status") != "ok").select("path", F.col("status").alias("reason"))
    return records, rejected


def export_files(files: DataFrame) -> DataFrame:
    """The JSON exports of a landed tree."""
    return select_files(files, prefix=EXPORTS_PREFIX, suffix=".json")


def staging_files(files: DataFrame) -> DataFrame:
    """The staged CSV batches of a landed tree."""
    return select_files(files, prefix=STAGING_PREFIX, suffix=".csv")


def archive_files(files: DataFrame) -> DataFrame:
    """The archived result files of a landed tree, and the parts of archive folders."""
    return select_files(files, pattern=ARCHIVE_PATTERN)


def landed_results(files: DataFrame) -> DataFrame:
    """The result files that were landed for loading."""
    return select_files(files, pattern=LANDED_PATTERN)


def to_target_rows(deltas: DataFrame) -> DataFrame:
    """Daily changes in the target's shape: id as decimal text, whole metrics as int."""
    return as_target_rows(deltas.withColumnRenamed("Id", "id"))


def empty_target_rows(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], TARGET_SCHEMA)


# ---------------------------------------------------------------------------------------------
# Batches


def incremental_batch(records: DataFrame, watermark) -> DataFrame:
    """Target rows a load appends: records dated on or after the watermark, changes within that
    batch, then the watermark day itself left out as already loaded."""
    return batch_changes(dated_since(records, watermark), watermark)


def dated_since(records: DataFrame, watermark) -> DataFrame:
    """Records with a valid date on or after the watermark: person, date and the three metrics."""
    return filter_since(with_parsed_date(records), "dateFor", watermark).select("Id", "dateFor", *DELTA_METRICS)


def batch_changes(dated: DataFrame, watermark, staged: bool = False) -> DataFrame:
    """Changes within a batch of dated records, without the watermark day, as target rows."""
    return to_target_rows(filter_after(metric_deltas(dated, staged=staged), "dateFor", watermark))


def full_rebuild_rows(records: DataFrame, start_date: str = DEFAULT_START_DATE) -> DataFrame:
    """Every record dated after the start date, with changes over each person's full history."""
    return to_target_rows(metric_deltas(filter_after(with_parsed_date(records), "dateFor", start_date)))


def catchup_rows(records: DataFrame, watermark) -> DataFrame:
    """All rows a day-by-day catch-up from the watermark appends, computed in one pass.

    Day by day, each load's batch is the previous loaded date d' and the next date d that has
    records; its rows on d are appended.  Equivalently, each record on d is compared within the
    pair (d', d).  Every record is therefore used twice, once as context for the next date's batch,
    and the changes run over series keyed by (batch date, person).
    """
    dated = filter_since(with_parsed_date(records), "dateFor", watermark)
    days = dated.select("dateFor").where(F.col("dateFor") > F.lit(watermark).cast("date")).distinct()
    # One row per calendar day with records: bounded by the calendar span, not the data size.
    ordered = Window.orderBy("dateFor")
    next_day = (
        days.select(
            F.coalesce(F.lag("dateFor").over(ordered), F.lit(watermark).cast("date")).alias("_context_day"),
            F.col("dateFor").alias("_batch"),
        )
    )
    main = dated.where(F.col("dateFor") > F.lit(watermark).cast("date")).withColumn("_batch", F.col("dateFor"))
    context = dated.join(F.broadcast(next_day), dated["dateFor"] == next_day["_context_day"]).drop("_context_day")
    changed = metric_deltas(main.unionByName(context), extra_keys=("_batch",))
    return to_target_rows(changed.where(F.col("dateFor") == F.col("_batch")))


def staged_batch_deltas(files: DataFrame) -> DataFrame:
    """Changes of each staged CSV batch on its own: series per (file, person), with the file's path."""
    records = staged_records(files)
    typed = records.select(
        "path",
        "Id",
        "ActivityDate",
        _whole(F.col("TotalSteps")).alias("TotalSteps"),
        "TotalDistance",
        _whole(F.col("Calories")).alias("Calories"),
    )
    return metric_deltas(with_parsed_date(typed), extra_keys=("path",))


# ---------------------------------------------------------------------------------------------
# Loads


# Marks the archives of incremental loads.
_RECORDS = "records"


def _archives_of_run(spark: SparkSession, root: str, run_time: datetime.datetime) -> tuple[list[str], datetime.datetime]:
    """The archives that exist from this run time on, second by second, and the first free second after them."""
    taken = []
    while exists(spark, path := f"{root.rstrip('/')}/{archive_name(run_time)}"):
        taken.append(path)
        run_time += datetime.timedelta(seconds=1)
    return taken, run_time


def _archive_and_append(
    spark: SparkSession, rows: DataFrame, target, root: str, run_time: datetime.datetime, source: str
) -> tuple[DataFrame, str]:
    """Archive the batch under the first free second from the run time on, then append the archive.

    Marker files tell a retry which load an archive belongs to (``source``) and how far its append came.
    """
    _, free = _archives_of_run(spark, root, run_time)
    mark(spark, f"{root.rstrip('/')}/_sources/{archive_name(free)}-{source}")
    path = archive_batch(rows.select(*TARGET_COLUMNS), root, free)
    return _append_archive(spark, target, path), path


def _append_archive(spark: SparkSession, target, path: str) -> DataFrame:
    archived = read_csv(spark, path, TARGET_SCHEMA)
    mark(spark, f"{path}/_APPENDING-{target.read().count()}")
    target.append(archived)
    mark(spark, f"{path}/_APPENDED")
    return archived


def _is_stopped(spark: SparkSession, path: str) -> bool:
    """Whether an archive is complete but its append did not end."""
    return is_complete(spark, path) and not exists(spark, f"{path}/_APPENDED")


def _finish_stopped_loads(spark: SparkSession, target, root: str, run_time: datetime.datetime) -> list[str]:
    """Bring in the archives of an incremental load of this run time that stopped before its append ended.

    All its rows are dated after what the target held, so their dates belong to them alone.
    """
    sources = names_in(spark, f"{root.rstrip('/')}/_sources")
    finished = []
    for path in _archives_of_run(spark, root, run_time)[0]:
        if f"{path.rsplit('/', 1)[1]}-{_RECORDS}" in sources and _is_stopped(spark, path):
            target.finish_append(read_csv(spark, path, TARGET_SCHEMA))
            mark(spark, f"{path}/_APPENDED")
            finished.append(path)
    return finished


def incremental_load(
    spark: SparkSession,
    files: DataFrame,
    target,
    archive_root: str,
    run_time: datetime.datetime,
    start_date: str = DEFAULT_START_DATE,
) -> LoadResult:
    """Append every accepted export record dated after the target's watermark.

    Creates the target if absent, resolves the watermark before writing, archives the batch as
    ``results_YYYYMMDD_HHMMSS`` CSV, then appends the archive.  Writes nothing when no record is
    dated after the watermark, so a rerun on the same inputs appends nothing.
    """
    return load_records(spark, *staged_export_records(spark, files), target, archive_root, run_time, start_date)


def load_records(
    spark: SparkSession,
    records: DataFrame,
    rejected: DataFrame,
    target,
    archive_root: str,
    run_time: datetime.datetime,
    start_date: str = DEFAULT_START_DATE,
) -> LoadResult:
    """Incremental load of already-typed records (Id, ActivityDate text, metrics) into the target.

    A load that stopped between archiving and appending is finished first by its retry, which is a
    load with the same run time.  New records with a run time used before get an archive of their
    own, named after the next free second.
    """
    target.ensure()
    finished = _finish_stopped_loads(spark, target, archive_root, run_time)
    watermark = _watermark(target, start_date)
    report_rejected(rejected, archive_root, run_time)
    # Dates are parsed once: the batch's rows are staged, then checked and transformed.
    dated = _stage(spark, dated_since(records, watermark), run_folder(spark, "load-batch"), "dated")
    if not dated.where(F.col("dateFor") > F.lit(watermark).cast("date")).isEmpty():
        rows = batch_changes(dated, watermark, staged=True)
        finished.append(_archive_and_append(spark, rows, target, archive_root, run_time, _RECORDS)[1])
    if not finished:
        return LoadResult(empty_target_rows(spark), rejected, watermark, None)
    return LoadResult(_read_archives(spark, finished), rejected, watermark, finished[-1])


def _read_archives(spark: SparkSession, paths: list[str]) -> DataFrame:
    rows = [read_csv(spark, path, TARGET_SCHEMA) for path in paths]
    return reduce(DataFrame.unionByName, rows)


def report_rejected(rejected: DataFrame, root: str, run_time: datetime.datetime) -> None:
    """Write the rejected files of a run, if any, to its partition of ``rejected`` next to the archives."""
    if not rejected.isEmpty():
        _write_run(rejected, f"{root.rstrip('/')}/rejected", run_time)


def _write_run(rows: DataFrame, path: str, run_time: datetime.datetime) -> None:
    """Write a run's rows to its own partition of a table; a retry of the run replaces only that one."""
    stamped = rows.withColumn("run", F.lit(run_time.strftime("%Y%m%d_%H%M%S")))
    stamped.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(path)


def load_staged_results(
    spark: SparkSession,
    files: DataFrame,
    target,
    archive_root: str,
    run_time: datetime.datetime,
    start_date: str = DEFAULT_START_DATE,
) -> LoadResult:
    """Load each staged batch's computed changes, leaving out the watermark day already loaded.

    A repeated load of the same files with the same run time appends nothing more; it finishes the
    append if that was stopped.
    """
    target.ensure()
    staged = staging_files(files)
    content = F.xxhash64("path", "content").cast("decimal(38,0)")
    source = "{}-{}".format(*staged.agg(F.count(F.lit(1)), F.coalesce(F.sum(content), F.lit(0))).first())
    sources = names_in(spark, f"{archive_root.rstrip('/')}/_sources")
    for path in _archives_of_run(spark, archive_root, run_time)[0]:
        if is_complete(spark, path) and f"{path.rsplit('/', 1)[1]}-{source}" in sources:
            return _finish_staged_load(spark, target, path, start_date)
    watermark = _watermark(target, start_date)
    not_on_watermark = ~F.col("dateFor").eqNullSafe(F.lit(watermark).cast("date"))
    if with_parsed_date(staged_records(staged)).where(not_on_watermark).isEmpty():
        return LoadResult(empty_target_rows(spark), no_rejects(spark), watermark, None)
    rows = to_target_rows(staged_batch_deltas(staged).where(not_on_watermark).drop("path"))
    appended, path = _archive_and_append(spark, rows, target, archive_root, run_time, source)
    return LoadResult(appended, no_rejects(spark), watermark, path)


def _finish_staged_load(spark: SparkSession, target, path: str, start_date: str) -> LoadResult:
    """Append the archive of a staged load unless that has been done.

    The target's row count before the append shows whether a stopped one took effect.
    """
    appended = empty_target_rows(spark)
    if _is_stopped(spark, path):
        archived, now = read_csv(spark, path, TARGET_SCHEMA), target.read().count()
        before = [int(n.split("-")[1]) for n in names_in(spark, path) if n.startswith("_APPENDING-")]
        if not before or now in before:
            appended = _append_archive(spark, target, path)
        elif now == max(before) + archived.count():
            mark(spark, f"{path}/_APPENDED")
        else:
            raise RuntimeError(f"the append of {path} stopped halfway; restore the target from a backup or its archives")
    return LoadResult(appended, no_rejects(spark), _watermark(target, start_date), path)


def load_from_table(
    spark: SparkSession,
    records: DataFrame,
    target,
    work_dir: str,
    run_time: datetime.datetime,
    start_date: str = DEFAULT_START_DATE,
) -> LoadResult:
    """Incremental load from the flat daily-records table, with malformed dates set aside.

    Rows with a malformed date are written to a quarantine table in ``work_dir``; rows without a
    date are skipped; the rest load as :func:`load_records` does, archived under ``work_dir``.
    """
    clean, quarantined = split_by_date_validity(records)
    _write_run(quarantined.where(F.col("reason") == "bad_date"), f"{work_dir.rstrip('/')}/quarantine", run_time)
    return load_records(spark, clean, no_rejects(spark), target, f"{work_dir.rstrip('/')}/archive", run_time, start_date)


def bulk_append(files: DataFrame, target) -> tuple[DataFrame, DataFrame]:
    """Append archived result files to the target by column position, each file whole or not at all.

    Every field of a file is type-checked before any row is appended; accepted files are appended
    together in one job commit.  Returns (appended rows, rejected files).
    """
    rows, rejected = positional_results(landed_results(files))
    appended = rows.drop("path")
    target.append(appended)
    return appended, rejected


def full_rebuild(spark: SparkSession, files: DataFrame, target, start_date: str = DEFAULT_START_DATE) -> LoadResult:
    """Replace the target's contents with a rebuild from all accepted export records, in one overwrite."""
    records, rejected = staged_export_records(spark, files)
    target.overwrite(full_rebuild_rows(records, start_date))
    return LoadResult(target.read(), rejected, datetime.date.fromisoformat(start_date), None)


def upsert_batch_by_date(
    spark: SparkSession,
    files: DataFrame,
    target,
    work_dir: str,
    start_date: str = DEFAULT_START_DATE,
    since: datetime.date | None = None,
) -> DataFrame:
    """Replace the target's rows on the batch's dates with the batch, so repeated loads leave no duplicates.

    The batch holds the records after ``since``, by default the target's watermark.  To load a batch
    again with corrected records, give the day it started from.  The batch is written once to
    ``work_dir`` and the target's affected dates are replaced in one dynamic partition overwrite.
    """
    target.ensure()
    watermark = since or _watermark(target, start_date)
    records, _ = staged_export_records(spark, files)
    batch = _stage(spark, incremental_batch(records, watermark), work_dir, "batch")
    target.replace_dates(batch)
    return target.read()


def catchup_daily_loads(
    spark: SparkSession, files: DataFrame, target, work_dir: str, start_date: str = DEFAULT_START_DATE
) -> DataFrame:
    """Bring the target up to date one day at a time, as a daily schedule would have.

    All days' rows are computed in one pass and staged by date; then each iteration reads the
    target's watermark, takes the next staged date after it and appends that day's rows.  A stop
    and rerun resumes from the target's watermark.  Returns every row appended by this run.
    """
    target.ensure()
    watermark = _watermark(target, start_date)
    records, _ = staged_export_records(spark, files)
    staged_path = _new_folder(work_dir, "catchup")
    catchup_rows(records, watermark).write.partitionBy("dateFor").parquet(staged_path)
    staged = spark.read.schema(TARGET_SCHEMA).parquet(staged_path).select(*TARGET_COLUMNS)
    # The loop runs over calendar days: a list bounded by the span of dates, not by the rows.
    days = [r[0] for r in staged.select("dateFor").distinct().orderBy("dateFor").collect()]
    appended_days = []
    for day in days:
        current = _watermark(target, start_date)
        if day <= current:
            continue
        target.append(staged.where(F.col("dateFor") == F.lit(day)))
        appended_days.append(day)
    return staged.where(F.col("dateFor").isin(appended_days)) if appended_days else empty_target_rows(spark)


def repaired_rows(target_rows: DataFrame) -> DataFrame:
    """Target rows without the extra zero-change copies of re-appended watermark days.

    Exact copies collapse to one.  Within a person-day that also has a row with a non-zero
    change, the rows whose three changes are all 0 are dropped.  Aggregations and an anti join
    with partial aggregation keep a large person-day spread over tasks.
    """
    return _without_zero_copies(target_rows.dropDuplicates())


def _without_zero_copies(distinct: DataFrame) -> DataFrame:
    nonzero = F.lit(False)
    for m in DELTA_METRICS:
        nonzero = nonzero | (F.coalesce(F.col(m + "Diff"), F.lit(0)) != 0)
    changed_days = distinct.where(nonzero).select("id", "dateFor").distinct()
    kept_zero = distinct.where(~nonzero).join(changed_days, on=["id", "dateFor"], how="left_anti")
    return distinct.where(nonzero).unionByName(kept_zero).select(*TARGET_COLUMNS)


# DuckDB SQL stating the target's rows after the repair of re-appended watermark days.
REPAIRED_TARGET_SQL = """
WITH d AS (SELECT DISTINCT * FROM loaded_days),
g AS (
  SELECT id, dateFor, count(*) AS n,
         bool_or(TotalStepsDiff <> 0 OR TotalDistanceDiff <> 0 OR CaloriesDiff <> 0) AS changed
  FROM d GROUP BY id, dateFor
)
SELECT d.id, d.dateFor, d.TotalSteps, d.TotalDistance, d.Calories, d.TotalStepsDiff, d.TotalDistanceDiff, d.CaloriesDiff
FROM d JOIN g ON d.id = g.id AND d.dateFor = g.dateFor
WHERE NOT (g.n > 1 AND g.changed AND d.TotalStepsDiff = 0 AND d.TotalDistanceDiff = 0 AND d.CaloriesDiff = 0)
"""

# DuckDB SQL stating the rows an incremental load from the daily-records table appends.
TABLE_LOAD_SQL = """
WITH wm AS (SELECT coalesce(max(dateFor), DATE '2016-03-24') AS w FROM loaded_days),
kept AS (
  SELECT coalesce(Id, 0) AS Id, CAST(try_strptime(ActivityDate, '%m/%d/%Y') AS DATE) AS dateFor,
         TotalSteps, TotalDistance, Calories
  FROM activity_days
  WHERE regexp_full_match(ActivityDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
    AND try_strptime(ActivityDate, '%m/%d/%Y') IS NOT NULL
), batch AS (
  SELECT kept.* FROM kept, wm WHERE kept.dateFor >= wm.w
), lagged AS (
  SELECT *, lag(TotalSteps) OVER s AS pS, lag(TotalDistance) OVER s AS pD, lag(Calories) OVER s AS pC
  FROM batch
  WINDOW s AS (PARTITION BY Id ORDER BY dateFor, TotalSteps NULLS FIRST, TotalDistance NULLS FIRST, Calories NULLS FIRST)
)
SELECT CAST(Id AS VARCHAR) AS id, dateFor,
  CAST(coalesce(TotalSteps, 0) AS INTEGER) AS TotalSteps,
  CAST(coalesce(TotalDistance, 0) AS DOUBLE) AS TotalDistance,
  CAST(coalesce(Calories, 0) AS INTEGER) AS Calories,
  CAST(coalesce(TotalSteps - pS, 0) AS INTEGER) AS TotalStepsDiff,
  CAST(coalesce(TotalDistance - pD, 0) AS DOUBLE) AS TotalDistanceDiff,
  CAST(coalesce(Calories - pC, 0) AS INTEGER) AS CaloriesDiff
FROM lagged, wm WHERE lagged.dateFor > wm.w
"""


def repair_boundary_duplicates(spark: SparkSession, target, work_dir: str) -> DataFrame:
    """Replace the target's contents with :func:`repaired_rows`."""
    finish_replacement(spark, target, work_dir, "repaired")
    distinct = _stage(spark, target.read().dropDuplicates(), work_dir, "distinct")
    return replace_contents(spark, target, _without_zero_copies(distinct), work_dir, "repaired")


def replace_contents(spark: SparkSession, target, rows: DataFrame, work_dir: str, name: str) -> DataFrame:
    """Replace the target's contents with rows computed from them; returns the target.

    The rows are written to ``work_dir`` first.  Replacing removes the old rows before it writes the new
    ones, so a run that stops in between leaves the target incomplete.  Its retry with the same
    ``work_dir`` and name then takes the written rows, see :func:`finish_replacement`; no other load may
    come before it.
    """
    path = _new_folder(work_dir, name)
    rows.write.parquet(path)
    _replace_with(spark, target, path)
    return target.read()


def _replace_with(spark: SparkSession, target, path: str) -> None:
    mark(spark, f"{path}/_REPLACING")
    target.overwrite(spark.read.schema(TARGET_SCHEMA).parquet(path))
    mark(spark, f"{path}/_REPLACED")


def finish_replacement(spark: SparkSession, target, work_dir: str, name: str) -> bool:
    """Finish a replacement of this name that stopped after it began to change the target, if there is one."""
    for folder in names_in(spark, work_dir):
        if folder.startswith(f"{name}-"):
            path = f"{work_dir.rstrip('/')}/{folder}"
            if exists(spark, f"{path}/_REPLACING") and not exists(spark, f"{path}/_REPLACED"):
                _replace_with(spark, target, path)
                return True
    return False


# The folder or landed file that holds one archived load.
_ARCHIVE_OF = r"^(.*results_[0-9]{8}_[0-9]{6}(?:\.csv)?)"


def _whole_archives(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, rejected) of archived loads, each accepted or left out whole; rows carry their ``archive``.

    An archive is left out when any part fails the type check, or when its folder was never finished.
    """
    archives = archive_files(files).withColumn("archive", F.regexp_extract("path", _ARCHIVE_OF, 1))
    # Folders of the file listing behind ``files``: at most one for each load.
    folders = {m[1] for f in files.inputFiles() if (m := re.match(r"(.*/results_[0-9]{8}_[0-9]{6})/part-[^/]*$", unquote(f)))}
    for folder in sorted(folders):
        if not is_complete(files.sparkSession, folder):
            archives = archives.where(~F.lit(folder).endswith(F.concat(F.lit("/"), "archive")))
    rows, rejected = positional_results(archives)
    archive = F.regexp_extract("path", _ARCHIVE_OF, 1).alias("archive")
    bad = rejected.select(archive).distinct()
    return rows.select("*", archive).join(bad, "archive", "left_anti"), rejected


def rollback_load(spark: SparkSession, files: DataFrame, target, work_dir: str, archive: str | None = None) -> DataFrame:
    """Take one load back out of the target: each line of its archive removes one equal row.

    ``archive`` is the path of the landed result file or of the archive folder in ``files``, by default
    the last one that fits the target's types.  Fails without changing the target when that archive is
    missing, unfinished or does not fit.
    """
    rows, _ = _whole_archives(files)
    found = archive or rows.agg(F.max("archive")).first()[0]
    loaded = rows.where(F.col("archive") == found).select(*TARGET_COLUMNS)
    if found is None or loaded.isEmpty():
        raise ValueError(f"no archived result that fits the target: {archive or 'results'}")
    name = "without-" + found.rsplit("/", 1)[-1]
    if finish_replacement(spark, target, work_dir, name):
        return target.read()
    return replace_contents(spark, target, target.read().exceptAll(loaded), work_dir, name)


def recover_from_archives(spark: SparkSession, files: DataFrame, target) -> tuple[DataFrame, DataFrame]:
    """Replace the target's rows on every archived date with the rows of all accepted archives.

    An archive with any part that fails the type check is ignored whole, and so is a folder that was
    never finished.  Recovering twice changes nothing more.  Returns (recovered target, rejected files).
    """
    rows, rejected = _whole_archives(files)
    target.replace_dates(rows.drop("path", "archive"))
    return target.read(), rejected


# ---------------------------------------------------------------------------------------------
# Backup and restore

# The header of results files; loads read them by position.
RESULT_COLUMNS = ["Id", *TARGET_COLUMNS[1:]]
# Results files are read whole, so each holds at most this many rows (about 70 bytes a row).
ROWS_PER_RESULTS_FILE = 1_000_000


def backup_target(target_rows: DataFrame, root: str, run_time: datetime.datetime) -> str:
    """Write all rows of a target as results files below ``root/results_YYYYMMDD_HHMMSS``; returns the folder.

    Fails when that folder exists, so a backup never changes or mixes with an earlier one.
    """
    path = f"{root.rstrip('/')}/{archive_name(run_time)}"
    rows = target_rows.select(*TARGET_COLUMNS).toDF(*RESULT_COLUMNS)
    write_csv(rows, path, mode="errorifexists", rows_per_file=ROWS_PER_RESULTS_FILE)
    return path


def restore_target(spark: SparkSession, backup: str, target, work_dir: str) -> DataFrame:
    """Fill an empty target from the results files of one backup, read by position; returns the target.

    Fails without writing when the backup was never finished, when any of its files does not fit the
    target's types, or when the target holds rows.  A restore that stopped can be repeated.
    """
    target.ensure()
    name = "restored-" + backup.rstrip("/").rsplit("/", 1)[1]
    if finish_replacement(spark, target, work_dir, name):
        return target.read()
    if not target.read().isEmpty():
        raise ValueError("only an empty target can be restored")
    if not is_complete(spark, backup):
        raise ValueError(f"the backup was never finished: {backup}")
    rows, rejected = positional_results(read_file_tree(spark, backup))
    if not rejected.isEmpty():
        raise ValueError(f"files that do not fit the target: {[r['path'] for r in rejected.take(5)]}")
    return replace_contents(spark, target, rows.drop("path"), work_dir, name)


def load_history(files: DataFrame) -> DataFrame:
    """One row per archived load: whether its file passes the type check, and what it appended.

    ``rows``, ``persons`` and the date range are null for an archive that fails the check (a
    bulk append would reject it whole).  The run stamp comes from the archive's name.
    """
    archives = archive_files(files)
    rows, rejected = positional_results(archives)
    per_file = rows.groupBy("path").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("id").alias("persons"),
        F.min("dateFor").alias("first_day"),
        F.max("dateFor").alias("last_day"),
    )
    listed = archives.select(
        "path", F.to_timestamp(F.regexp_extract("path", r"results_([0-9]{8}_[0-9]{6})", 1), "yyyyMMdd_HHmmss").alias("run_at")
    )
    return (
        listed.join(rejected.select("path", F.lit(False).alias("_bad")), "path", "left")
        .join(per_file, "path", "left")
        .select(
            "path",
            "run_at",
            F.col("_bad").isNull().alias("accepted"),
            F.coalesce("rows", F.when(F.col("_bad").isNull(), F.lit(0))).cast("bigint").alias("rows"),
            F.col("persons").cast("bigint").alias("persons"),
            "first_day",
            "last_day",
        )
    )


# ---------------------------------------------------------------------------------------------
# Late records


def _is_skipped(records: DataFrame, target_rows: DataFrame, watermark, start_date: str) -> DataFrame:
    """Records with a person, dated after the start date and on or before the watermark, whose day is not loaded."""
    dated = with_parsed_date(records).where(
        F.col("Id").isNotNull()
        & (F.col("dateFor") > F.lit(start_date).cast("date"))
        & (F.col("dateFor") <= F.lit(watermark).cast("date"))
    )
    loaded = target_rows.select("id", "dateFor").distinct()
    keyed = dated.withColumnRenamed("Id", "_person").withColumn("id", F.col("_person").cast("string"))
    return keyed.join(loaded, on=["id", "dateFor"], how="left_anti").drop("id").withColumnRenamed("_person", "Id")


def backfill_rows(repaired: DataFrame, late: DataFrame) -> DataFrame:
    """The target's rows with late days added and the changes of the rows after them corrected.

    ``repaired`` has no exact copies.  ``late`` holds (id, dateFor, metrics), one row per person and day,
    on days the target lacks; missing metrics are null.  Each added row is then alone on its day, so only
    the last row of the day before it and the first row of the day after it matter.  The target is cut
    down to those two rows of each day by one aggregation, and the window over a person's days is
    bounded by the calendar, however many rows a person has.
    """
    diffs = [m + "Diff" for m in DELTA_METRICS]
    of_late_people = repaired.join(late.select("id").distinct(), "id", "left_semi")
    row = F.struct(*DELTA_METRICS, *diffs)
    stored = of_late_people.groupBy("id", "dateFor").agg(F.min(row).alias("first"), F.max(row).alias("last"), F.lit(False).alias("added"))
    no_changes = [F.lit(None).cast(repaired.schema[d].dataType).alias(d) for d in diffs]
    metrics = [F.col(m).cast(repaired.schema[m].dataType).alias(m) for m in DELTA_METRICS]
    new = late.select("id", "dateFor", F.struct(*metrics, *no_changes).alias("first"))
    days = stored.unionByName(new.select("*", F.col("first").alias("last"), F.lit(True).alias("added")))

    series = Window.partitionBy("id").orderBy("dateFor")
    before = days.withColumn("before", F.lag("last").over(series)).withColumn("after_added", F.lag("added").over(series))
    changes = [F.coalesce(F.col("first")[m] - F.col("before")[m], F.lit(0)).alias(f"new{m}Diff") for m in DELTA_METRICS]
    changed = before.where(F.col("added") | F.col("after_added")).select("id", "dateFor", "first.*", "added", *changes)

    corrected = changed.where(~F.col("added")).drop("added")
    kept = repaired.join(corrected, TARGET_COLUMNS, "left").select(
        "id", "dateFor", *DELTA_METRICS, *[F.coalesce("new" + d, d).alias(d) for d in diffs]
    )
    added = changed.where("added").select("id", "dateFor", *DELTA_METRICS, *[F.col("new" + d).alias(d) for d in diffs])
    return as_target_rows(kept.unionByName(added)).fillna(0)


def backfill_late_records(
    spark: SparkSession, files: DataFrame, target, work_dir: str, start_date: str = DEFAULT_START_DATE
) -> DataFrame:
    """Load the export records that the watermark has kept out, and correct the changes that follow them.

    The target is repaired first, as :func:`repair_boundary_duplicates` does.  Of several late records of
    one person and day, the one with the most steps, distance and calories counts.  A second backfill adds
    nothing, and a stopped one can be repeated with the same ``work_dir``.  Returns the target.
    """
    finish_replacement(spark, target, work_dir, "backfilled")
    distinct = _stage(spark, target.read().dropDuplicates(), work_dir, "distinct")
    repaired = _stage(spark, _without_zero_copies(distinct), work_dir, "repaired-rows")
    records, _ = staged_export_records(spark, files)
    skipped = _is_skipped(records, repaired, _watermark(target, start_date), start_date)
    greatest = skipped.groupBy("Id", "dateFor").agg(F.max(F.struct(*DELTA_METRICS)).alias("_most"))
    late = greatest.select(F.col("Id").cast("string").alias("id"), "dateFor", "_most.*")
    late = _stage(spark, late, work_dir, "late")
    return replace_contents(spark, target, backfill_rows(repaired, late), work_dir, "backfilled")


# ---------------------------------------------------------------------------------------------
# Checks against the target


def reconcile(target_rows: DataFrame, rebuild_rows: DataFrame) -> DataFrame:
    """Person-days whose multiset of rows differs between the target and a rebuild.

    Both sides are counted together per full row, then one aggregation per person-day gives their
    row counts and whether any row's counts differ.  Values are compared exactly.
    """
    sides = target_rows.select(*TARGET_COLUMNS, F.lit(1).alias("_t"), F.lit(0).alias("_r")).unionByName(
        rebuild_rows.select(*TARGET_COLUMNS, F.lit(0).alias("_t"), F.lit(1).alias("_r"))
    )
    per_row = sides.groupBy(*TARGET_COLUMNS).agg(F.sum("_t").alias("_t"), F.sum("_r").alias("_r"))
    per_day = per_row.groupBy("id", "dateFor").agg(
        F.sum("_t").cast("bigint").alias("target_rows"),
        F.sum("_r").cast("bigint").alias("rebuild_rows"),
        F.max((F.col("_t") != F.col("_r")).cast("int")).alias("_differs"),
    )
    return per_day.where(F.col("_differs") == 1).drop("_differs")


def late_records_skipped(records: DataFrame, target_rows: DataFrame, watermark, start_date: str = DEFAULT_START_DATE) -> DataFrame:
    """Export records the single global watermark keeps out for good: dated after the start date
    and on or before the watermark, with no target row for that person and date."""
    missing = _is_skipped(records, target_rows, watermark, start_date)
    return missing.groupBy("Id", "dateFor", "path").agg(F.count(F.lit(1)).alias("records"))


def beside_last_loaded(records: DataFrame, target_rows: DataFrame) -> DataFrame:
    """Each dated record beside the person's last target row from an earlier day, null if there is none.

    ``records`` has path, Id, dateFor and the metrics.  Of several rows on that day, the one with the most
    steps, distance and calories counts.  Both sides are first reduced to one row for each person and day,
    so the search runs over the calendar of a person, however many records they sent.
    """
    loaded = F.struct(F.col("dateFor").alias("day"), *DELTA_METRICS)
    stored = target_rows.groupBy("id", "dateFor").agg(F.max(loaded).alias("row"))
    key = F.col("Id").cast("string").alias("id")
    asked = records.where(F.col("Id").isNotNull()).select(key, "dateFor").distinct().withColumn("row", F.lit(None).cast(stored.schema["row"].dataType))
    days = stored.unionByName(asked).groupBy("id", "dateFor").agg(F.max("row").alias("row"))
    earlier = Window.partitionBy("id").orderBy("dateFor").rowsBetween(Window.unboundedPreceding, -1)
    found = days.select(F.col("id").alias("_id"), F.col("dateFor").alias("_day"), F.last("row", ignorenulls=True).over(earlier).alias("_row"))
    found = found.where(F.col("_row").isNotNull())
    joined = records.join(found, (F.col("Id").cast("string") == F.col("_id")) & (F.col("dateFor") == F.col("_day")), "left")
    names = {"day": "loaded_date", "TotalSteps": "loaded_steps", "TotalDistance": "loaded_distance", "Calories": "loaded_calories"}
    return joined.select("path", "Id", "dateFor", *DELTA_METRICS, *[F.col("_row")[c].alias(n) for c, n in names.items()])


# ---------------------------------------------------------------------------------------------
# Helpers


def _watermark(target, start_date: str) -> datetime.date:
    """The target's latest date, or the start date while it is empty."""
    return target.latest_date() or datetime.date.fromisoformat(start_date)


def _whole(x):
    return F.when(x == F.floor(x), x.try_cast("bigint"))


def _new_folder(work_dir: str, name: str) -> str:
    """A new path for every attempt, so that a retry never meets what a stopped attempt left."""
    return f"{work_dir.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def _stage(spark: SparkSession, rows: DataFrame, work_dir: str, name: str) -> DataFrame:
    """Write rows once to a folder of the run and read them back, cutting the lineage."""
    path = _new_folder(work_dir, name)
    rows.write.parquet(path)
    return spark.read.parquet(path)


def no_rejects(spark: SparkSession) -> DataFrame:
    """An empty report of rejected files."""
    return spark.createDataFrame([], "path string, reason string")
