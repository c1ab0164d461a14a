"""Projections and filters over daily records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacelake.functions.dates import is_valid_mdy, parse_mdy


def with_parsed_date(df: DataFrame, text_col: str = "ActivityDate", date_col: str = "dateFor") -> DataFrame:
    """Keep rows whose date text is valid month/day/year and add the parsed date.

    Null, malformed and impossible dates are left out; use :func:`split_by_date_validity` to keep
    them aside instead.
    """
    return df.where(is_valid_mdy(F.col(text_col))).withColumn(date_col, parse_mdy(F.col(text_col)))


def filter_has_date(df: DataFrame, date_col: str) -> DataFrame:
    """Skip records without a date."""
    return df.where(F.col(date_col).isNotNull())


def filter_since(df: DataFrame, date_col: str, watermark) -> DataFrame:
    """Records dated on or after the watermark (that day is context for the changes)."""
    return df.where(F.col(date_col) >= F.lit(watermark).cast("date"))


def filter_after(df: DataFrame, date_col: str, watermark) -> DataFrame:
    """Records dated strictly after the watermark: those a load appends."""
    return df.where(F.col(date_col) > F.lit(watermark).cast("date"))


def drop_boundary_day(df: DataFrame, date_col: str, watermark) -> DataFrame:
    """Remove the watermark day, which the previous load already holds."""
    return df.where(~F.col(date_col).eqNullSafe(F.lit(watermark).cast("date")))


def project_metrics(df: DataFrame, key: str, date: str, metrics: Sequence[str], date_alias: str = "dateFor") -> DataFrame:
    """Key, date (renamed) and the metrics, in that order."""
    return df.select(F.col(key), F.col(date).alias(date_alias), *[F.col(m) for m in metrics])


def fill_numeric_nulls(df: DataFrame, columns: Sequence[str], value: int = 0) -> DataFrame:
    """Replace nulls (and NaN) in the given numeric columns; other columns stay as they are."""
    return df.fillna(value, subset=list(columns))


def null_key_as(col: str, value: int = 0) -> Column:
    """A key column whose nulls form one group under ``value``."""
    return F.coalesce(F.col(col), F.lit(value).cast("bigint")).alias(col)

