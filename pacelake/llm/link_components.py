"""Connected components of a set of links, by alternating star contractions.

Every step joins each node's links with the smallest node among them, so a node with many links is
an aggregation with map-side combine, never a collected group.  Each round is written to the shared
folder, which keeps plans short and lets a lost executor's work be read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacelake.workspace import run_folder


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.min("v").alias("m"))


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every linked node other than the smallest of its component.

    The component is its smallest node.  Links of a node with itself, or with null, do not count.
    """
    spark, folder = links.sparkSession, run_folder(links.sparkSession, "components")
    stars = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(F.col(a) != F.col(b)).distinct()
    before, turn = None, 0
    while True:
        both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (
            both.join(_smallest(both), "u")
            .where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.least("m", "u").alias("v"))
        )
        large = large.distinct()
        joined = large.join(_smallest(large), "u")
        small = joined.select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("link"))
        path = f"{folder}/{turn}"
        small.select("link.*").where(F.col("u") != F.col("v")).distinct().write.parquet(path)
        stars = spark.read.parquet(path)
        now = tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
        if now == before:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before, turn = now, turn + 1
