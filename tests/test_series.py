"""Previous-row changes on small built rows: hot keys, copies, nulls and partition boundaries."""

from __future__ import annotations

import datetime
import random

import pytest

from pacelake.operators.series import series_changes
from pacelake.plans.daily import daily_deltas
from pacelake.plans.summaries import activity_shares_unfilled, entity_leaderboard
from tests import brute
from tests.compare import diff_multisets

SCHEMA = "Id bigint, dateFor date, TotalSteps bigint, TotalDistance double, Calories bigint"
RAW_SCHEMA = (
    "Id bigint, ActivityDate string, TotalSteps bigint, TotalDistance double, Calories bigint, "
    "VeryActiveMinutes bigint, FairlyActiveMinutes bigint, LightlyActiveMinutes bigint, SedentaryMinutes bigint"
)


def _rows(seed: int, n: int = 600):
    rng = random.Random(seed)
    base = datetime.date(2016, 3, 25)
    rows = []
    for _ in range(n):
        # One hot person holds about half of the rows; a few repeat exactly.
        pid = 1 if rng.random() < 0.5 else rng.randint(2, 12)
        day = base + datetime.timedelta(days=rng.randint(0, 9))
        steps = rng.choice([None, rng.randint(0, 50)])
        dist = rng.choice([None, round(rng.random() * 5, 2)])
        cal = rng.choice([None, rng.randint(1000, 1010)])
        rows.append((pid, day, steps, dist, cal))
    rows += rows[:40]
    rows += [(1, base, 5, 1.0, 1000)] * 25
    return rows


def _brute(rows):
    return [(d[1], d[2], d[3], d[4], d[5], d[6], d[7], d[8]) for d in brute.deltas(rows)]


@pytest.mark.parametrize("partitions", [1, 3, 17])
@pytest.mark.parametrize("seed", [1, 2])
def test_changes_match_plain_python_across_partitions(spark, partitions, seed):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    metrics = ["TotalSteps", "TotalDistance", "Calories"]
    out = series_changes(df, ["Id"], ["dateFor", *metrics], metrics, partitions=partitions)
    got = [(r.Id, r.dateFor, r.TotalSteps, r.TotalDistance, r.Calories, r.TotalStepsDiff, r.TotalDistanceDiff,
            r.CaloriesDiff) for r in out.collect()]
    want = [(d[1], d[2], *(r for r in d[9][2:5]), d[6], d[7], d[8]) for d in brute.deltas(rows)]
    assert not diff_multisets(got, want), diff_multisets(got, want)


def test_changes_do_not_depend_on_input_partitioning(spark):
    rows = _rows(3)
    metrics = ["TotalSteps", "TotalDistance", "Calories"]
    outs = []
    for parts in (1, 4, 9):
        df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
        outs.append(sorted(map(tuple, series_changes(df, ["Id"], ["dateFor", *metrics], metrics, partitions=7).collect()),
                           key=repr))
    assert outs[0] == outs[1] == outs[2]


def test_value_columns_must_order_the_series(spark):
    df = spark.createDataFrame([], SCHEMA)
    with pytest.raises(ValueError):
        series_changes(df, ["Id"], ["dateFor"], ["TotalSteps"])


# The golden rows below are made up for the test: two people, a 64-bit id, a null metric, a gap,
# a zero-minute day, a padded date, a record before the start date and one without a date.
GOLDEN = [
    (101, "3/25/2016", 1000, 1.5, 1800, 10, 20, 70, 900),
    (101, "3/26/2016", 1500, 2.25, 1900, 25, 25, 50, 400),
    (101, "3/27/2016", None, 0.0, 1500, 0, 0, 0, 0),
    (101, "4/1/2016", 800, 1.0, 1700, None, 10, 10, 80),
    (4000000001, "3/27/2016", 500, 0.75, 1450, 50, 50, 50, 50),
    (4000000001, "03/25/2016", 200, 0.25, 1400, 0, 0, 100, 300),
    (7, "3/26/2016", 300, 0.5, 1300, 0, 0, 0, 1440),
    (9, None, 5, None, None, None, None, None, None),
]


def test_golden_daily_deltas(spark):
    out = daily_deltas(spark.createDataFrame(GOLDEN, RAW_SCHEMA))
    got = sorted((r.Id, r.dateFor.isoformat(), r.TotalSteps, r.TotalDistance, r.Calories, r.TotalStepsDiff,
                  r.TotalDistanceDiff, r.CaloriesDiff) for r in out.collect())
    assert got == [
        (7, "2016-03-26", 300, 0.5, 1300, 0, 0.0, 0),
        (101, "2016-03-25", 1000, 1.5, 1800, 0, 0.0, 0),
        (101, "2016-03-26", 1500, 2.25, 1900, 500, 0.75, 100),
        (101, "2016-03-27", 0, 0.0, 1500, 0, -2.25, -400),
        (101, "2016-04-01", 800, 1.0, 1700, 0, 1.0, 200),
        (4000000001, "2016-03-25", 200, 0.25, 1400, 0, 0.0, 0),
        (4000000001, "2016-03-27", 500, 0.75, 1450, 300, 0.5, 50),
    ]


def test_golden_shares_keep_nulls_visible(spark):
    out = activity_shares_unfilled(spark.createDataFrame(GOLDEN, RAW_SCHEMA))
    got = {(r.Id, r.ActivityDate and r.ActivityDate.isoformat()): (r.VeryActivePercentage, r.SedentaryPercentage)
           for r in out.collect()}
    assert got[(101, "2016-03-25")] == (1.0, 90.0)
    assert got[(101, "2016-03-27")] == (None, None)
    assert got[(101, "2016-04-01")] == (None, None)
    assert got[(7, "2016-03-26")] == (0.0, 100.0)
    assert got[(4000000001, "2016-03-27")] == (25.0, 25.0)


def test_golden_leaderboard_order_and_rounding(spark):
    rows = [r for r in GOLDEN if r[1] is not None]
    out = entity_leaderboard(spark.createDataFrame(rows, RAW_SCHEMA)).collect()
    assert [(r.Id, r.AverageDailySteps, r.AverageTotalDistance, r.AverageCalories) for r in out] == [
        (101, 1100.0, 1.188, 1725.0),
        (4000000001, 350.0, 0.5, 1425.0),
        (7, 300.0, 0.5, 1300.0),
    ]


def test_copies_and_empty_range_partitions(spark):
    day = datetime.date(2016, 4, 1)
    rows = ([(1, day, 5, 1.0, 100)] * 60 + [(1, day, 7, 1.5, 120)] * 60
            + [(1, day + datetime.timedelta(days=1), None, 2.0, 90)] * 30 + [(2, day, 1, 0.1, 10)] * 3)
    metrics = ["TotalSteps", "TotalDistance", "Calories"]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    out = series_changes(df, ["Id"], ["dateFor", *metrics], metrics, partitions=40)
    got = [tuple(r) for r in out.collect()]
    want = [(d[1], d[2], *d[9][2:5], d[6], d[7], d[8]) for d in brute.deltas(rows)]
    assert not diff_multisets(got, want), diff_multisets(got, want)
