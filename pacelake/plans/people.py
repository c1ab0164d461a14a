"""Who reported when: one valid record per day, gaps in tracking, and how long people keep reporting.

Rows without an Id or a valid date are left out.  Every plan first reduces the records to one row per
person and day (or week) by partial aggregation, so an account that sends many records a day adds no
more rows to a later step than anyone else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacelake.operators.records import with_parsed_date
from pacelake.schemas import ACTIVITY_DAYS_SCHEMA

VALUE_COLUMNS = [c for c in ACTIVITY_DAYS_SCHEMA.fieldNames() if c not in ("Id", "ActivityDate", "received_at")]
RECORD_ORDER = ["received_at", *VALUE_COLUMNS]


def _dated(records: DataFrame) -> DataFrame:
    return with_parsed_date(records).where(F.col("Id").isNotNull())


def current_daily_records(records: DataFrame) -> DataFrame:
    """The last record received for each person and day, whole, and how many were received for it.

    Of records received at the same moment, the one with the greatest values counts, in column order.
    """
    last = _dated(records).groupBy("Id", "dateFor").agg(
        F.max(F.struct(*RECORD_ORDER)).alias("_last"), F.count(F.lit(1)).alias("records")
    )
    return last.select("Id", "dateFor", *[F.col("_last")[c].alias(c) for c in [*VALUE_COLUMNS, "received_at"]], "records")


def tracking_gaps(records: DataFrame) -> DataFrame:
    """Each longest run of days without a record between two recorded days of a person."""
    days = _dated(records).select("Id", "dateFor").distinct()
    before = F.lag("dateFor").over(Window.partitionBy("Id").orderBy("dateFor"))
    gaps = days.withColumn("before", before).where(F.datediff("dateFor", "before") > 1)
    return gaps.select(
        "Id",
        F.date_add("before", 1).alias("first_missing"),
        F.date_sub("dateFor", 1).alias("last_missing"),
        (F.datediff("dateFor", "before") - 1).cast("bigint").alias("missing_days"),
    )


def weekly_retention(records: DataFrame) -> DataFrame:
    """For the people who began in the same week, how many report in each later week, and their share."""
    weeks = _dated(records).select("Id", F.trunc("dateFor", "week").alias("week")).distinct()
    began = weeks.withColumn("first_week", F.min("week").over(Window.partitionBy("Id")))
    later = (F.datediff("week", "first_week") / 7).cast("int").alias("weeks_later")
    counted = began.groupBy("first_week", later).agg(F.count(F.lit(1)).alias("people"))
    # One row per pair of weeks by now.
    all_people = F.max("people").over(Window.partitionBy("first_week"))
    return counted.withColumn("share", F.col("people") / all_people)


def tracker_outages(records: DataFrame) -> DataFrame:
    """For each calendar day, how many tracked people sent no record.

    A person is expected from their first to their last recorded day.  The people expected on a day are a
    running sum of those who began by then less those who had ended, so no person's days are listed; what
    is summed has one row for each day of the calendar.
    """
    days = _dated(records).select("Id", "dateFor").distinct()
    spans = days.groupBy("Id").agg(F.min("dateFor").alias("first"), F.max("dateFor").alias("last"))
    steps = F.explode(F.array(F.struct(F.col("first").alias("day"), F.lit(1).alias("step")),
                              F.struct(F.date_add("last", 1).alias("day"), F.lit(-1).alias("step"))))
    changes = spans.select(steps.alias("c")).groupBy("c.day").agg(F.sum("c.step").alias("change"), F.lit(0).alias("sent"))
    sent = days.groupBy(F.col("dateFor").alias("day")).agg(F.lit(0).alias("change"), F.count(F.lit(1)).alias("sent"))
    known = changes.unionByName(sent).groupBy("day").agg(F.sum("change").alias("change"), F.sum("sent").alias("sent"))
    in_order = Window.orderBy("day")  # one row for each day of the calendar at most
    expected = known.select("day", "sent", F.sum("change").over(in_order).alias("expected"), F.lead("day").over(in_order).alias("next"))
    # Days on which nobody began, ended or sent a record lie between two known ones.
    every = F.explode(F.sequence("day", F.coalesce(F.date_sub("next", 1), "day"))).alias("dateFor")
    missing = F.col("expected") - F.when(F.col("dateFor") == F.col("day"), F.col("sent")).otherwise(0)
    counted = expected.select("*", every).where("expected > 0").select("dateFor", "expected", missing.alias("missing"))
    return counted.withColumn("missing_share", F.col("missing") / F.col("expected"))


def unusual_step_days(records: DataFrame, factor: int = 3, days: int = 28) -> DataFrame:
    """Days with more than ``factor`` times a person's usual steps, or less than that part of them.

    Usual is the median over the ``days`` calendar days before, as far as they have a record.  There is one
    record for each day, so a person's window is bounded by the calendar.
    """
    current = current_daily_records(records).where(F.col("TotalSteps").isNotNull())
    before = Window.partitionBy("Id").orderBy(F.unix_date("dateFor")).rangeBetween(-days, -1)
    judged = current.select(
        "Id", "dateFor", "TotalSteps",
        F.percentile("TotalSteps", F.lit(0.5)).over(before).alias("usual_steps"),
        F.count("TotalSteps").over(before).alias("days"),
    )
    return judged.where((F.col("TotalSteps") > F.col("usual_steps") * factor) | (F.col("TotalSteps") * factor < F.col("usual_steps")))


#: Size of a daily summary: 2**14 registers keep the standard error of an estimate below 1 %.
SUMMARY_BITS = 14


def daily_people(records: DataFrame) -> DataFrame:
    """(dateFor, people): a mergeable summary of the people with a record on each day, a few KB each."""
    return _dated(records).groupBy("dateFor").agg(F.hll_sketch_agg("Id", F.lit(SUMMARY_BITS)).alias("people"))


def people_between(summaries: DataFrame, first, last) -> DataFrame:
    """One row, ``people``: about how many different people were active from ``first`` to ``last``."""
    days = summaries.where(F.col("dateFor").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return days.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("people")), F.lit(0)).alias("people"))


def active_people(summaries: DataFrame, ranges: Sequence[int] = (7, 28)) -> DataFrame:
    """For each day with records, about how many people were active in the days up to it, from daily summaries alone."""
    ahead = F.explode(F.sequence(F.lit(0), F.lit(max(ranges) - 1))).alias("ago")
    spread = summaries.select(F.col("dateFor").alias("day"), "people", ahead).withColumn("dateFor", F.date_add("day", F.col("ago")))
    counts = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ago") < n, F.col("people")))).alias(f"people_{n}") for n in ranges]
    return spread.groupBy("dateFor").agg(*counts, F.min("ago").alias("_nearest")).where("_nearest = 0").drop("_nearest")


_DATED_SQL = """
WITH dated AS (
  SELECT *, CAST(try_strptime(ActivityDate, '%m/%d/%Y') AS DATE) AS dateFor FROM activity_days
  WHERE Id IS NOT NULL AND regexp_full_match(ActivityDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
    AND try_strptime(ActivityDate, '%m/%d/%Y') IS NOT NULL
)"""

# DuckDB SQL stating the last record of each person and day.
CURRENT_RECORDS_SQL = f"""{_DATED_SQL}
SELECT Id, dateFor, {", ".join(VALUE_COLUMNS)}, received_at, records FROM (
  SELECT *, count(*) OVER (PARTITION BY Id, dateFor) AS records,
    row_number() OVER (PARTITION BY Id, dateFor ORDER BY {", ".join(c + " DESC NULLS LAST" for c in RECORD_ORDER)}) AS place
  FROM dated
) WHERE place = 1
"""

# DuckDB SQL stating the gaps between recorded days.
TRACKING_GAPS_SQL = f"""{_DATED_SQL}, days AS (SELECT DISTINCT Id, dateFor FROM dated),
pairs AS (SELECT Id, dateFor, lag(dateFor) OVER (PARTITION BY Id ORDER BY dateFor) AS before FROM days)
SELECT Id, CAST(before + 1 AS DATE) AS first_missing, CAST(dateFor - 1 AS DATE) AS last_missing, dateFor - before - 1 AS missing_days
FROM pairs WHERE dateFor - before > 1
"""

# DuckDB SQL stating how many people of each first week report later.
WEEKLY_RETENTION_SQL = f"""{_DATED_SQL}, weeks AS (SELECT DISTINCT Id, CAST(date_trunc('week', dateFor) AS DATE) AS week FROM dated),
began AS (SELECT Id, min(week) AS first_week FROM weeks GROUP BY Id),
counted AS (
  SELECT first_week, CAST((week - first_week) // 7 AS INTEGER) AS weeks_later, count(*) AS people
  FROM weeks JOIN began USING (Id) GROUP BY 1, 2
)
SELECT c.first_week, c.weeks_later, c.people, c.people / b.people AS share
FROM counted c JOIN counted b ON c.first_week = b.first_week AND b.weeks_later = 0
"""

# DuckDB SQL stating how many tracked people sent no record on each day.
TRACKER_OUTAGES_SQL = f"""{_DATED_SQL}, days AS (SELECT DISTINCT Id, dateFor FROM dated),
spans AS (SELECT Id, unnest(generate_series(min(dateFor), max(dateFor), INTERVAL 1 DAY))::DATE AS dateFor FROM days GROUP BY Id)
SELECT dateFor, count(*) AS expected, count(*) - count(d.Id) AS missing, (count(*) - count(d.Id)) / count(*) AS missing_share
FROM spans LEFT JOIN days d USING (Id, dateFor) GROUP BY dateFor
"""

# DuckDB SQL stating the days with far more or far fewer steps than usual.
UNUSUAL_DAYS_SQL = f"""WITH current AS ({CURRENT_RECORDS_SQL})
SELECT c.Id, c.dateFor, c.TotalSteps, median(b.TotalSteps) AS usual_steps, count(*) AS days
FROM current c JOIN current b ON b.Id = c.Id AND b.dateFor BETWEEN c.dateFor - 28 AND c.dateFor - 1 AND b.TotalSteps IS NOT NULL
WHERE c.TotalSteps IS NOT NULL GROUP BY ALL
HAVING c.TotalSteps > 3 * median(b.TotalSteps) OR c.TotalSteps * 3 < median(b.TotalSteps)
"""
