"""Per-record shares, per-person averages and rankings, trends, watermarks and date checks.

All of these are single-pass scans or aggregations with map-side partial aggregation, so a person
or a date holding a large share of the rows adds rows to many tasks, never to one.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacelake.functions.dates import PADDED_MDY, is_valid_mdy, parse_mdy
from pacelake.functions.numbers import half_away_mean
from pacelake.operators.records import null_key_as, with_parsed_date
from pacelake.schemas import DEFAULT_START_DATE, DELTA_METRICS, MINUTE_COLUMNS, SHARE_COLUMNS

# ---------------------------------------------------------------------------------------------
# Activity-level shares


def row_total(parts: list[str]) -> Column:
    """Sum of the parts; null when any part is null."""
    return reduce(add, [F.col(p) for p in parts])


def percent_of_total(part: Column, total: Column) -> Column:
    """``part / total * 100``, unrounded; null when the total is 0 or null (divided before scaling)."""
    return F.try_divide(part, total) * F.lit(100.0)


def share_columns(fill: bool) -> list[Column]:
    """The four activity-level percentages of the row's own tracked minutes."""
    total = row_total(MINUTE_COLUMNS)
    out = []
    for part, name in zip(MINUTE_COLUMNS, SHARE_COLUMNS):
        pct = percent_of_total(F.col(part).cast("double"), total.cast("double"))
        out.append((F.coalesce(pct, F.lit(0.0)) if fill else pct).alias(name))
    return out


def activity_shares(records: DataFrame) -> DataFrame:
    """Share of each day's tracked minutes at each activity level, per kept record.

    Records with a null or malformed date are left out; null percentages are shown as 0.0 and a
    null Id as 0.  The base is the row's own total, not the 1,440 minutes of a day.
    """
    dated = with_parsed_date(records)
    return dated.select(null_key_as("Id"), "dateFor", *share_columns(fill=True))


def activity_shares_unfilled(records: DataFrame) -> DataFrame:
    """Percentages for every record, keeping missing values visible as nulls.

    ``ActivityDate`` becomes the date its text denotes, or null when the text is not valid.
    """
    return records.select(
        "Id", parse_mdy(F.col("ActivityDate")).alias("ActivityDate"), *share_columns(fill=False)
    )


def raw_shares_filled(records: DataFrame) -> DataFrame:
    """Percentages per raw record with the original date text, nulls shown as 0.0 and a null Id as 0."""
    return records.select(null_key_as("Id"), "ActivityDate", *share_columns(fill=True))


# ---------------------------------------------------------------------------------------------
# Averages and rankings

AVERAGE_COLUMNS = ["AverageDailySteps", "AverageTotalDistance", "AverageCalories"]


def _mean(records: DataFrame, metric: str) -> Column:
    # Sums stay in 64-bit integers (fractions in whole hundredths), which aggregate on the fast
    # path; an overflow raises rather than wraps.  Only the per-group rounding uses decimals.
    if records.schema[metric].dataType.simpleString() in ("double", "float"):
        cents = (F.col(metric).cast("decimal(18,2)") * 100).cast("bigint")
        return half_away_mean(F.sum(cents).cast("decimal(38,0)") / 100, F.count(cents))
    return half_away_mean(F.sum(F.col(metric).cast("bigint")), F.count(metric))


def metric_averages(records: DataFrame, metrics: dict[str, str], key: str = "Id") -> DataFrame:
    """Each person's mean of the given columns (name to output name), rounded half away from zero to 3 places.

    Means are exact: sums are whole numbers (fractions at two decimals) and the rounding is an
    integer division.  Null values are skipped, absent days do not count, copies count each time,
    and records without a key form one group with a null key.
    """
    return records.groupBy(key).agg(*[_mean(records, m).alias(name) for m, name in metrics.items()])


def entity_averages(records: DataFrame, key: str = "Id") -> DataFrame:
    """Each person's mean steps, distance and calories, by the rules of :func:`metric_averages`."""
    return metric_averages(records, dict(zip(DELTA_METRICS, AVERAGE_COLUMNS)), key)


def entity_leaderboard(records: DataFrame) -> DataFrame:
    """People by rounded average daily steps, most first (nulls last); ties by Id, a null Id last."""
    return entity_averages(records).orderBy(
        F.col("AverageDailySteps").desc_nulls_last(), F.col("Id").asc_nulls_last()
    )


def target_leaderboard(target: DataFrame) -> DataFrame:
    """The same ranking over the warehouse target, keyed by the text id as the dashboard reads it."""
    return entity_averages(target, key="id").orderBy(
        F.col("AverageDailySteps").desc_nulls_last(), F.col("id").asc_nulls_last()
    )


def entity_trend(target: DataFrame, entity_id: str) -> DataFrame:
    """One person's calorie and distance levels and changes by date: the data behind the trend charts."""
    return (
        target.where(F.col("id") == F.lit(entity_id))
        .select("id", "dateFor", "Calories", "CaloriesDiff", "TotalDistance", "TotalDistanceDiff")
        .orderBy("dateFor")
    )


def smallest_id(target: DataFrame) -> str | None:
    """The smallest id of the target in text order (a scalar computed by one aggregation)."""
    return target.agg(F.min("id")).first()[0]


# ---------------------------------------------------------------------------------------------
# Watermark


def high_watermark(target: DataFrame, default: str = DEFAULT_START_DATE) -> DataFrame:
    """One row: the latest loaded date over all persons, or the default for an empty target."""
    wm = F.coalesce(F.max("dateFor"), F.lit(default).cast("date"))
    return target.agg(wm.alias("watermark")).select(
        "watermark", F.date_format("watermark", PADDED_MDY).alias("watermark_text")
    )


def watermark_value(target: DataFrame, default: str = DEFAULT_START_DATE):
    """The watermark as a ``datetime.date``, resolved before anything is written."""
    return high_watermark(target, default).first()["watermark"]


# ---------------------------------------------------------------------------------------------
# Date checks and quarantine


def date_texts(records: DataFrame) -> DataFrame:
    """Each distinct date text with the day it denotes (null when invalid) and how many rows carry it."""
    return (
        records.where(F.col("ActivityDate").isNotNull())
        .groupBy("ActivityDate")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("ActivityDate", parse_mdy(F.col("ActivityDate")).alias("dateFor"), "rows")
    )


def date_problem(text: Column) -> Column:
    """``missing_date`` for a null text, ``bad_date`` for an invalid one, else null."""
    return F.when(text.isNull(), F.lit("missing_date")).when(~is_valid_mdy(text), F.lit("bad_date"))


def split_by_date_validity(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined): the quarantine carries every input column plus ``reason``."""
    reason = date_problem(F.col("ActivityDate"))
    clean = records.where(reason.isNull())
    quarantined = records.where(reason.isNotNull()).withColumn("reason", reason)
    return clean, quarantined


# ---------------------------------------------------------------------------------------------
# Approximate daily statistics (mergeable sketches, partial aggregation per task)

PERCENTILE_ACCURACY = 10_000  # rank error at most rows / 10,000
DISTINCT_RSD = 0.01  # relative standard error of the distinct-count sketch


def approx_step_percentiles(records: DataFrame) -> DataFrame:
    """Per date: rows, and approximate median and 90th percentile of steps."""
    dated = with_parsed_date(records).where(F.col("TotalSteps").isNotNull())
    q = F.percentile_approx("TotalSteps", [0.5, 0.9], PERCENTILE_ACCURACY)
    return (
        dated.groupBy("dateFor")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select("dateFor", "rows", F.col("_q")[0].alias("p50_steps"), F.col("_q")[1].alias("p90_steps"))
    )


def approx_entities_per_day(records: DataFrame) -> DataFrame:
    """Per date: records, and the approximate number of distinct people reporting."""
    dated = with_parsed_date(records).where(F.col("Id").isNotNull())
    return dated.groupBy("dateFor").agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("Id", DISTINCT_RSD).alias("entities"),
    )


# ---------------------------------------------------------------------------------------------
# DuckDB SQL stating what each summary returns over the source tables, used to test the jobs.

# DuckDB test of a valid month/day/year text in column ActivityDate.
VALID_MDY_SQL = (
    "regexp_full_match(ActivityDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
    "AND try_strptime(ActivityDate, '%m/%d/%Y') IS NOT NULL"
)
PARSED_MDY_SQL = "CAST(try_strptime(ActivityDate, '%m/%d/%Y') AS DATE)"


def _share_sql(fill: bool) -> str:
    total = "(VeryActiveMinutes + FairlyActiveMinutes + LightlyActiveMinutes + SedentaryMinutes)"
    parts = []
    for part, name in zip(MINUTE_COLUMNS, SHARE_COLUMNS):
        pct = f"(CAST({part} AS DOUBLE) / CAST(nullif({total}, 0) AS DOUBLE)) * 100.0"
        parts.append(f"coalesce({pct}, 0.0) AS {name}" if fill else f"{pct} AS {name}")
    return ", ".join(parts)


ACTIVITY_SHARES_SQL = f"""
SELECT coalesce(Id, 0) AS Id, {PARSED_MDY_SQL} AS dateFor, {_share_sql(True)}
FROM activity_days WHERE {VALID_MDY_SQL}
"""

ACTIVITY_SHARES_UNFILLED_SQL = f"""
SELECT Id, CASE WHEN {VALID_MDY_SQL} THEN {PARSED_MDY_SQL} END AS ActivityDate, {_share_sql(False)}
FROM activity_days
"""

RAW_SHARES_FILLED_SQL = f"""
SELECT coalesce(Id, 0) AS Id, ActivityDate, {_share_sql(True)}
FROM activity_days
"""


def _mean_sql(scaled_sum: str, n: str) -> str:
    # scaled_sum is the exact sum times 1000 as an integer; half away from zero, then / 1000.
    return (
        f"CASE WHEN {n} > 0 THEN CAST(sign({scaled_sum}) * ((2 * abs({scaled_sum}) + {n}) // (2 * {n})) AS DOUBLE)"
        " / 1000.0 END"
    )


def _averages_sql(table: str, key: str) -> str:
    steps = "CAST(sum(CAST(TotalSteps AS HUGEINT)) * 1000 AS HUGEINT)"
    dist = "CAST(sum(CAST(round(TotalDistance * 100) AS HUGEINT)) * 10 AS HUGEINT)"
    cal = "CAST(sum(CAST(Calories AS HUGEINT)) * 1000 AS HUGEINT)"
    return f"""
SELECT {key},
  {_mean_sql(steps, "count(TotalSteps)")} AS AverageDailySteps,
  {_mean_sql(dist, "count(TotalDistance)")} AS AverageTotalDistance,
  {_mean_sql(cal, "count(Calories)")} AS AverageCalories
FROM {table} GROUP BY {key}
"""


ENTITY_AVERAGES_SQL = _averages_sql("activity_days", "Id")
ENTITY_LEADERBOARD_SQL = ENTITY_AVERAGES_SQL + " ORDER BY AverageDailySteps DESC NULLS LAST, Id ASC NULLS LAST"
TARGET_LEADERBOARD_SQL = _averages_sql("loaded_days", "id") + " ORDER BY AverageDailySteps DESC NULLS LAST, id ASC"

ENTITY_TREND_SQL = """
SELECT id, dateFor, Calories, CaloriesDiff, TotalDistance, TotalDistanceDiff
FROM loaded_days WHERE id = (SELECT min(id) FROM loaded_days) ORDER BY dateFor
"""

HIGH_WATERMARK_SQL = f"""
SELECT coalesce(max(dateFor), DATE '{DEFAULT_START_DATE}') AS watermark,
       strftime(coalesce(max(dateFor), DATE '{DEFAULT_START_DATE}'), '%m/%d/%Y') AS watermark_text
FROM loaded_days
"""

DATE_TEXTS_SQL = f"""
SELECT ActivityDate, CASE WHEN {VALID_MDY_SQL} THEN {PARSED_MDY_SQL} END AS dateFor, count(*) AS rows
FROM activity_days WHERE ActivityDate IS NOT NULL GROUP BY ActivityDate
"""

QUARANTINE_SQL = f"""
SELECT *, CASE WHEN ActivityDate IS NULL THEN 'missing_date' ELSE 'bad_date' END AS reason
FROM activity_days WHERE ActivityDate IS NULL OR NOT ({VALID_MDY_SQL})
"""

SCAN_TARGET_SQL = """
SELECT id, dateFor, TotalSteps, TotalDistance, Calories, TotalStepsDiff, TotalDistanceDiff, CaloriesDiff
FROM loaded_days
"""


# ---------------------------------------------------------------------------------------------
# Weekly totals


def weekly_activity_totals(records: DataFrame) -> DataFrame:
    """Each person's totals per ISO week, over the days with records.

    Records with a null or malformed date are left out; records without an Id form one person.
    Distances are added at two decimals, so the order of rows does not change a sum.
    """
    dated = records.withColumn("day", parse_mdy(F.col("ActivityDate"))).where(F.col("day").isNotNull())
    return dated.groupBy("Id", F.trunc("day", "week").alias("week_start")).agg(
        F.countDistinct("day").alias("days"),
        F.sum("TotalSteps").alias("TotalSteps"),
        F.sum(F.col("TotalDistance").cast("decimal(18,2)")).cast("double").alias("TotalDistance"),
        F.sum("Calories").alias("Calories"),
        *[F.sum(c).alias(c) for c in MINUTE_COLUMNS],
    )


# DuckDB SQL stating the weekly totals.
WEEKLY_TOTALS_SQL = """
WITH d AS (
  SELECT *, CAST(try_strptime(ActivityDate, '%m/%d/%Y') AS DATE) AS day FROM activity_days
  WHERE regexp_full_match(ActivityDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
)
SELECT Id, CAST(date_trunc('week', day) AS DATE) AS week_start, count(DISTINCT day) AS days,
  CAST(sum(TotalSteps) AS BIGINT) AS TotalSteps,
  CAST(sum(CAST(TotalDistance AS DECIMAL(18, 2))) AS DOUBLE) AS TotalDistance,
  CAST(sum(Calories) AS BIGINT) AS Calories,
  CAST(sum(VeryActiveMinutes) AS BIGINT) AS VeryActiveMinutes,
  CAST(sum(FairlyActiveMinutes) AS BIGINT) AS FairlyActiveMinutes,
  CAST(sum(LightlyActiveMinutes) AS BIGINT) AS LightlyActiveMinutes,
  CAST(sum(SedentaryMinutes) AS BIGINT) AS SedentaryMinutes
FROM d WHERE day IS NOT NULL GROUP BY 1, 2
"""
