"""CSV exports and run-stamped archives, written by the executors as folders of part files."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Text options that keep values exact through a CSV round trip: no trimming, empty text kept
# apart from null, line breaks quoted, quotes doubled, timestamps with microseconds and offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_ROUND_TRIP = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "escape": '"',
}
# Reading back: an unquoted empty field is null and a quoted "" is empty text.  The null marker is
# set to a NUL character so that the quoted empty text is not taken for it.
_READ_BACK = {
    **_ROUND_TRIP,
    "multiLine": "true",
    "mode": "FAILFAST",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "nullValue": "\u0000",
}


# A file whose fields may hold line breaks is read by one task, so files are kept small however large the export is.
ROWS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write comma-separated UTF-8 text with a header line in every part file and no index column.

    ``rows_per_file`` bounds the rows of a part file; 0 sets no bound.
    """
    df.write.mode(mode).option("maxRecordsPerFile", rows_per_file).options(**_ROUND_TRIP).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv` back with the given column types."""
    return spark.read.schema(schema).options(**_READ_BACK).csv(path)


def archive_name(run_time: datetime.datetime) -> str:
    """``results_YYYYMMDD_HHMMSS`` for a run time."""
    return "results_" + run_time.strftime("%Y%m%d_%H%M%S")


def _located(spark: SparkSession, path: str):
    """A path in the cluster's file system, and that file system."""
    located = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return located, located.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    located, system = _located(spark, path)
    return system.exists(located)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """The names directly in a folder, none if it does not exist."""
    located, system = _located(spark, folder)
    return sorted(f.getPath().getName() for f in system.listStatus(located)) if system.exists(located) else []


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, or leave the one that is there.  Readers skip names that start with ``_``."""
    located, system = _located(spark, path)
    system.createNewFile(located)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a folder of part files was written to its end, as its ``_SUCCESS`` marker shows."""
    return exists(spark, f"{path}/_SUCCESS")


def archive_batch(df: DataFrame, root: str, run_time: datetime.datetime) -> str:
    """Write one run's rows under ``root/results_YYYYMMDD_HHMMSS`` as headered CSV with ISO dates.

    Fails without writing when that folder exists, finished or not.  Returns the path.
    """
    path = f"{root.rstrip('/')}/{archive_name(run_time)}"
    write_csv(df, path, mode="errorifexists")
    return path
