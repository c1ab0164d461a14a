"""Small operators and column functions on rows the tests build."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from pacelake.functions.dates import ISO_DATE, PADDED_MDY, RUN_STAMP, format_date
from pacelake.operators.records import (
    drop_boundary_day,
    fill_numeric_nulls,
    filter_after,
    filter_has_date,
    filter_since,
    project_metrics,
)
from pacelake.plans.summaries import high_watermark, percent_of_total, row_total


def test_projection_renames_the_date_and_keeps_order(spark):
    df = spark.createDataFrame([(1, "3/25/2016", 10, 1.0, 100, "x")], "Id long, ActivityDate string, TotalSteps long, "
                               "TotalDistance double, Calories long, Other string")
    out = project_metrics(df, "Id", "ActivityDate", ["TotalSteps", "TotalDistance", "Calories"])
    assert out.columns == ["Id", "dateFor", "TotalSteps", "TotalDistance", "Calories"]


def test_date_filters_and_boundary(spark):
    days = [datetime.date(2016, 3, d) for d in (23, 24, 25)] + [None]
    df = spark.createDataFrame([(d,) for d in days], "dateFor date")
    assert filter_has_date(df, "dateFor").count() == 3
    assert sorted(r[0].day for r in filter_since(df, "dateFor", "2016-03-24").collect()) == [24, 25]
    assert [r[0].day for r in filter_after(df, "dateFor", "2016-03-24").collect()] == [25]
    kept = drop_boundary_day(df, "dateFor", "2016-03-24").collect()
    assert sorted((r[0] is None, r[0] and r[0].day) for r in kept) == [(False, 23), (False, 25), (True, None)]


def test_fill_replaces_nulls_only_in_given_columns(spark):
    df = spark.createDataFrame([(None, None, None)], "a long, b double, c string")
    assert tuple(fill_numeric_nulls(df, ["a", "b"]).first()) == (0, 0.0, None)


def test_date_formats(spark):
    df = spark.createDataFrame([(datetime.datetime(2016, 4, 5, 18, 0, 7),)], "t timestamp")
    got = df.select(format_date(F.col("t"), PADDED_MDY), format_date(F.col("t"), ISO_DATE),
                    format_date(F.col("t"), RUN_STAMP)).first()
    assert tuple(got) == ("04/05/2016", "2016-04-05", "20160405_180007")


def test_row_total_and_percent_of_total(spark):
    df = spark.createDataFrame([(10, 20, 70, 900), (0, 0, 0, 0), (None, 1, 1, 1)], "a long, b long, c long, d long")
    out = df.select(row_total(["a", "b", "c", "d"]).alias("t"),
                    percent_of_total(F.col("a").cast("double"), row_total(["a", "b", "c", "d"]).cast("double")).alias("p"))
    assert [tuple(r) for r in out.collect()] == [(1000, 1.0), (0, None), (None, None)]


def test_watermark_defaults_on_an_empty_target(spark):
    empty = spark.createDataFrame([], "dateFor date")
    assert tuple(high_watermark(empty).first()) == (datetime.date(2016, 3, 24), "03/24/2016")
    one = spark.createDataFrame([(datetime.date(2016, 4, 15),), (datetime.date(2016, 4, 8),)], "dateFor date")
    assert tuple(high_watermark(one).first()) == (datetime.date(2016, 4, 15), "04/15/2016")
