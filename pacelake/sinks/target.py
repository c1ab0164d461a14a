"""The warehouse target: eight columns, one row per person-day load, append-mostly.

Two stores are supported behind one small interface:

* :class:`ParquetTarget`, a Parquet dataset partitioned by ``dateFor``.  Partitioning by date
  lets the watermark query, date filters and date replacement touch only the dates involved, and
  a dynamic partition overwrite replaces whole dates in one job commit.
* :class:`JdbcTarget`, a table in an existing JDBC database that every executor can reach.

No key is declared: a person has one row per day and loads may legitimately repeat a day.
"""

from __future__ import annotations

import datetime
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pacelake.schemas import TARGET_COLUMNS, TARGET_SCHEMA


def as_target_rows(df: DataFrame) -> DataFrame:
    """Cast a frame with the eight target columns to the target's types and column order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TARGET_SCHEMA.fields])


class ParquetTarget:
    """A target kept as a Parquet dataset partitioned by ``dateFor``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def exists(self) -> bool:
        try:
            self.spark.read.schema(TARGET_SCHEMA).parquet(self.path)
            return True
        except AnalysisException:
            return False

    def ensure(self) -> None:
        """Create an empty target if none exists; an existing one keeps its rows and schema."""
        empty = self.spark.createDataFrame([], TARGET_SCHEMA)
        empty.write.mode("ignore").partitionBy("dateFor").parquet(self.path)

    def read(self) -> DataFrame:
        """The stored rows in the declared column order (the partition column is stored last)."""
        return self.spark.read.schema(TARGET_SCHEMA).parquet(self.path).select(*TARGET_COLUMNS)

    def latest_date(self) -> datetime.date | None:
        """The latest date that has rows; only the newest date folders are opened."""
        rows = self.read()
        days = {m[1] for path in rows.inputFiles() if (m := re.search(r"/dateFor=(\d{4}-\d{2}-\d{2})/", path))}
        for day in map(datetime.date.fromisoformat, sorted(days, reverse=True)):
            if not rows.where(F.col("dateFor") == F.lit(day)).isEmpty():
                return day
        return None

    def append(self, rows: DataFrame) -> None:
        """Append rows in one job commit."""
        as_target_rows(rows).write.mode("append").partitionBy("dateFor").parquet(self.path)

    def replace_dates(self, rows: DataFrame) -> None:
        """Replace every date present in ``rows`` with those rows; other dates stay untouched."""
        (
            as_target_rows(rows)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("dateFor")
            .parquet(self.path)
        )

    def finish_append(self, rows: DataFrame) -> None:
        """Bring in all of ``rows``, whose append may have stopped halfway; their dates hold no other rows."""
        self.replace_dates(rows)

    def overwrite(self, rows: DataFrame) -> None:
        """Replace the whole contents in one overwrite.  ``rows`` must not be read from this target."""
        (
            as_target_rows(rows)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy("dateFor")
            .parquet(self.path)
        )


class JdbcTarget:
    """A target kept in a JDBC table; column names keep their case and ``id`` is stored as text."""

    def __init__(self, spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None):
        self.spark = spark
        self.url = url
        self.table = table
        self.properties = dict(properties or {})

    def _writer(self, rows: DataFrame, mode: str):
        return (
            as_target_rows(rows)
            .write.format("jdbc")
            .mode(mode)
            .option("url", self.url)
            .option("dbtable", self.table)
            .option("createTableColumnTypes", "id VARCHAR(64)")
            .options(**self.properties)
        )

    def exists(self) -> bool:
        try:
            self.read().schema
            return True
        except Exception:
            return False

    def ensure(self) -> None:
        """Create the table if absent; an existing table is left alone."""
        self._writer(self.spark.createDataFrame([], TARGET_SCHEMA), "ignore").save()

    def read(self) -> DataFrame:
        df = (
            self.spark.read.format("jdbc")
            .option("url", self.url)
            .option("dbtable", self.table)
            .options(**self.properties)
            .load()
        )
        return as_target_rows(df)

    def latest_date(self) -> datetime.date | None:
        """The latest date that has rows."""
        return self.read().agg(F.max("dateFor")).first()[0]

    def append(self, rows: DataFrame) -> None:
        """Append rows; the writer commits per partition, so append a batch already archived."""
        self._writer(rows, "append").save()

    def finish_append(self, rows: DataFrame) -> None:
        """Bring in those of ``rows`` that are missing, as their append may have stopped halfway."""
        self.append(as_target_rows(rows).exceptAll(self.read()))
