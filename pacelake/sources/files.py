"""Raw file trees as DataFrames, and landing them as a Parquet table.

A file tree is read with Spark's ``binaryFile`` source: one row per file with its bytes, spread
over tasks by file, so listing and reading scale with the number of files.  Downstream parsers
take any DataFrame with ``path`` (relative to the tree's root) and ``content`` columns, whether
it comes from a live folder or from a landed table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_COLUMNS = ["path", "length", "content", "modified_at"]


def relative_key(full_path: Column, root: str) -> Column:
    """The part of a listed path below ``root``, with ``/`` separators."""
    marker = "/" + root.strip("/").split(":", 1)[-1].lstrip("/") + "/"
    return F.substr(full_path, F.instr(full_path, marker) + F.lit(len(marker)))


def read_file_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` as (path, length, content, modified_at), path relative to the root.

    As Spark's file listing does, empty files and files under any name starting with ``_`` or
    ``.`` are skipped; the same rule is applied to the relative key, so it holds on any store.
    """
    raw = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
    )
    key = relative_key(F.col("path"), root)
    listed = raw.select(
        key.alias("path"),
        F.col("length"),
        F.col("content"),
        F.col("modificationTime").alias("modified_at"),
    )
    return listed.where((F.col("length") > 0) & ~F.col("path").rlike(r"(^|/)[_.]"))


def land_file_tree(spark: SparkSession, root: str, dest: str) -> DataFrame:
    """Land every file below ``root`` into a Parquet table at ``dest`` keyed by relative path.

    Bytes are stored unchanged.  Returns the landed table read back: (key, length, content).
    """
    files = read_file_tree(spark, root)
    files.select(F.col("path").alias("key"), "length", "content").write.mode("errorifexists").parquet(dest)
    return spark.read.parquet(dest)


def select_files(files: DataFrame, prefix: str = "", suffix: str = "", pattern: str | None = None) -> DataFrame:
    """Files whose relative path starts with ``prefix`` and ends with ``suffix`` (or matches ``pattern``)."""
    cond = F.col("path").startswith(prefix) & F.col("path").endswith(suffix)
    if pattern is not None:
        cond = cond & F.col("path").rlike(pattern)
    return files.where(cond)
