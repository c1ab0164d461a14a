"""Deal documents to shards of near-equal bytes by best-fit-decreasing bin packing.

Copies of one text form an indivisible group.  Groups go, largest first, into the fullest shard that
still has room for them.  Only a bounded number of items is packed one by one:

- groups above a small share of a shard are items of their own; their number is bounded by the share;
- smaller groups are first gathered into a fixed number of bundles by hash;
- a group too large for any shard is cut into parts by document id.

So the packing itself costs the same at every input size, and everything else is aggregation.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pacelake.workspace import run_folder

#: Bundles of small groups for each shard; a group above one bundle's mean size is its own item.
BUNDLES_PER_SHARD = 512
#: Parts for each shard's worth of bytes in a group that no shard can hold.
PARTS_PER_SHARD = 32
#: Documents numbered together when slots are given.
ROWS_PER_CELL = 50_000


def best_fit_decreasing(sizes: list[int], capacity: int) -> tuple[list[int], int]:
    """Bin of each item, and how many bins were opened.

    Bins are kept ordered by remaining capacity, so the tightest one is found by binary search.
    """
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    room, bins, opened = [], [0] * len(sizes), 0
    for i in order:
        at = bisect_left(room, (sizes[i], -1))
        if at == len(room):
            left, bins[i] = capacity - sizes[i], opened
            opened += 1
        else:
            left, bins[i] = room.pop(at)
            left -= sizes[i]
        insort(room, (left, bins[i]))
    return bins, opened


def fewest_bytes(sizes: list[int], shards: int) -> list[int]:
    """Bin of each item for the smallest capacity found with which at most ``shards`` bins are needed."""
    low = max(-(-sum(sizes) // shards), max(sizes, default=0), 1)
    high = low + max(sizes, default=0)
    while (packed := best_fit_decreasing(sizes, high))[1] > shards:
        high *= 2
    best = packed[0]
    while high - low > max(1, low // 100_000):
        middle = (low + high) // 2
        packed = best_fit_decreasing(sizes, middle)
        if packed[1] <= shards:
            best, high = packed[0], middle
        else:
            low = middle + 1
    return best


def pack_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shard and slot of every document, with its size and a checksum of its text.

    A document's size is its UTF-8 bytes plus 8; a null text has no bytes and a checksum of 0, and
    counts as a copy of the empty text.  Slots run from 0 without gaps in each shard.  Copies share
    a shard unless together they exceed a shard's size.  Columns: id, size, text_crc32, shard, slot.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    sized = run_folder(spark, "sized-documents")
    docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("group"),
    ).write.parquet(sized)
    rows = spark.read.parquet(sized)
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    share = max(1, total // shards)

    groups = rows.groupBy("group").agg(F.sum("size").alias("bytes"))
    # At most shards * BUNDLES_PER_SHARD groups can be this large.
    large = groups.where(F.col("bytes") > share // BUNDLES_PER_SHARD).select(
        "group",
        F.when(F.col("bytes") > share, F.ceil(F.col("bytes") * PARTS_PER_SHARD / share)).otherwise(1).alias("parts"),
    )
    large_path = run_folder(spark, "large-groups")
    large.write.parquet(large_path)
    large = F.broadcast(spark.read.parquet(large_path))
    part = F.when(F.col("parts") > 1, F.pmod(F.xxhash64("id"), F.col("parts"))).otherwise(0)
    bundle = F.pmod(F.col("group"), F.lit(shards * BUNDLES_PER_SHARD))
    items = rows.join(large, "group", "left").select(
        "id",
        "size",
        "text_crc32",
        F.when(F.col("parts").isNull(), bundle).otherwise(F.col("group")).alias("item"),
        F.when(F.col("parts").isNull(), -1).otherwise(part).cast("long").alias("part"),
    )
    sizes = items.groupBy("item", "part").agg(F.sum("size").alias("bytes")).orderBy("item", "part").collect()
    bins = fewest_bytes([r["bytes"] for r in sizes], shards)
    placed = spark.createDataFrame(
        [(r["item"], r["part"], b) for r, b in zip(sizes, bins)], "item long, part long, shard int"
    )
    dealt = items.join(F.broadcast(placed), ["item", "part"])

    # Slots: documents are numbered inside cells, and each cell starts where the one before it ends.
    cells = max(1, count // (shards * ROWS_PER_CELL) + 1)
    dealt = dealt.withColumn("cell", F.pmod(F.xxhash64("id", "text_crc32"), F.lit(cells)))
    earlier = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy("shard", "cell")
        .agg(F.count("*").alias("n"))
        .select("shard", "cell", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    )
    number = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("id", "text_crc32"))
    return dealt.join(F.broadcast(starts), ["shard", "cell"]).select(
        "id", "size", "text_crc32", "shard", (F.col("start") + number - 1).alias("slot")
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_shards(docs, shards=24).select(
        F.col("id").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
