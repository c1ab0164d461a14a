"""Daily changes per person: the transform at the heart of every load.

For each person (``Id``; records without one form a single series under 0), rows are ordered by
date and, for rows of one date, by steps, distance and calories with nulls first.  Each metric's
change is its value minus the previous row's, 0 for the first row or when either value is missing;
calendar gaps are ignored.  Missing metrics are shown as 0 only after the changes are computed, so a
missing value gives a change of 0 on its own row and on the next one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacelake.functions.dates import parse_mdy
from pacelake.operators.records import null_key_as
from pacelake.operators.series import series_changes
from pacelake.schemas import DELTA_METRICS

DELTA_COLUMNS = ["Id", "dateFor", *DELTA_METRICS, *[m + "Diff" for m in DELTA_METRICS]]


def metric_deltas(
    dated: DataFrame,
    key: str = "Id",
    extra_keys: tuple[str, ...] = (),
    staged: bool = False,
    metrics: Sequence[str] = DELTA_METRICS,
) -> DataFrame:
    """Changes of numeric columns, by default steps, distance and calories, over a frame that already has ``dateFor``.

    Rows with a null ``dateFor`` are left out.  ``extra_keys`` split the series further (one file
    of a batch, say).  Null metrics become 0 after the changes are taken.  Output:
    ``extra_keys``, key, dateFor, metrics, changes.  ``staged`` says the input is already a
    written table, so it is not copied again before being read twice.
    """
    slim = dated.select(*extra_keys, null_key_as(key), "dateFor", *metrics)
    changed = series_changes(
        slim,
        keys=[*extra_keys, key],
        order=["dateFor", *metrics],
        values=metrics,
        where=F.col("dateFor").isNotNull(),
        stage_input=not staged,
    )
    filled = [F.coalesce(F.col(m), F.lit(0).cast(slim.schema[m].dataType)).alias(m) for m in metrics]
    return changed.select(*extra_keys, key, "dateFor", *filled, *[m + "Diff" for m in metrics])


def daily_deltas(records: DataFrame) -> DataFrame:
    """Each person's steps, distance and calories per day with the change since their previous row.

    ``records`` has ``Id``, ``ActivityDate`` text and the metrics.  Rows whose date text is null or
    not valid month/day/year are left out.  One output row per kept row, copies included.
    """
    # The date is parsed once in a projection; metric_deltas drops the rows where it is null.
    return metric_deltas(records.withColumn("dateFor", parse_mdy(F.col("ActivityDate"))))


# DuckDB SQL stating the daily changes over the activity_days table, used to test the job.
DAILY_DELTAS_SQL = """
WITH kept AS (
  SELECT coalesce(Id, 0) AS Id,
         CAST(try_strptime(ActivityDate, '%m/%d/%Y') AS DATE) AS dateFor,
         TotalSteps, TotalDistance, Calories
  FROM activity_days
  WHERE regexp_full_match(ActivityDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
    AND try_strptime(ActivityDate, '%m/%d/%Y') IS NOT NULL
), w AS (
  SELECT *,
    lag(TotalSteps) OVER s AS pS, lag(TotalDistance) OVER s AS pD, lag(Calories) OVER s AS pC
  FROM kept
  WINDOW s AS (PARTITION BY Id ORDER BY dateFor, TotalSteps NULLS FIRST,
               TotalDistance NULLS FIRST, Calories NULLS FIRST)
)
SELECT Id, dateFor,
  CAST(coalesce(TotalSteps, 0) AS BIGINT) AS TotalSteps,
  CAST(coalesce(TotalDistance, 0) AS DOUBLE) AS TotalDistance,
  CAST(coalesce(Calories, 0) AS BIGINT) AS Calories,
  CAST(coalesce(TotalSteps - pS, 0) AS BIGINT) AS TotalStepsDiff,
  CAST(coalesce(TotalDistance - pD, 0) AS DOUBLE) AS TotalDistanceDiff,
  CAST(coalesce(Calories - pC, 0) AS BIGINT) AS CaloriesDiff
FROM w
"""
