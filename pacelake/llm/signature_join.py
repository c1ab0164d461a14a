"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A document's signature is 64 minimum hashes of its word shingles, b = 16 bits each; the distance of two
signatures is the number of values in which they differ.  Documents with a Jaccard similarity of 0.85
differ in 9.6 of 64 values on average and in more than 23 once in 100,000 pairs, so 23 is the
threshold.  The signature is split into 12 chunks.  By the pigeonhole principle two signatures within
the threshold differ in at most one value of some chunk, so each document lists every chunk with
each of its values left out in turn: 64 keys, of which all such pairs share at least one.

What follows keeps the work linear in large groups of copies:

1. Documents with equal sets are one class, and only its smallest id is listed.
2. The members of a list that are within the threshold are joined by a spanning forest, not by all
   their pairs.  The components of all forests are clusters; no link leaves a cluster.
3. The full sets of each cluster are compared exactly, in blocks of a bounded size, and again only a
   spanning forest of the links is kept.  Their components are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacelake.llm.link_components import components
from pacelake.llm.set_links import LINKS, TEXTS_AT_ONCE, link_batch, links_within, shingle_sets, spanning_forest
from pacelake.llm.word_arrays import mix
from pacelake.workspace import run_folder

VALUES = 64
THRESHOLD = 23
#: One chunk for every two of the differences that the threshold allows, and one more.
CHUNKS = np.array_split(np.arange(VALUES), (THRESHOLD + 1) // 2)

#: A list with more members than this counts as one cluster without comparing them.  It is looked for in a
#: sample, since this only makes clusters larger, never the result another.
LONG_LIST, SAMPLED = 50_000, 64

_MULTIPLIERS = mix(np.arange(VALUES, dtype=np.uint64) + np.uint64(77)) | np.uint64(1)
_PAIR_BITS = np.uint64(0x5555555555555555)


def signatures(sets: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """The minimum hashes of each text's set, one row each; a text without shingles has zeros."""
    out = np.zeros((texts, VALUES), np.uint16)
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    if starts.size:
        spread = sets << np.uint64(14)
        for i, multiplier in enumerate(_MULTIPLIERS):
            least = np.minimum.reduceat(spread * multiplier, starts)
            out[owner[starts], i] = (mix(least) & np.uint64(0xFFFF)).astype(np.uint16)
    return out


def chunk_keys(values: np.ndarray) -> np.ndarray:
    """For each signature, a key for every chunk and every value left out of it."""
    mixed = mix(values.astype(np.uint64) + (np.arange(VALUES, dtype=np.uint64) << np.uint64(16)) + np.uint64(1))
    keys = np.empty((len(values), VALUES), np.uint64)
    for chunk in CHUNKS:
        keys[:, chunk] = mix(mixed[:, chunk].sum(axis=1, dtype=np.uint64)[:, None] - mixed[:, chunk] + chunk.astype(np.uint64))
    return keys.view(np.int64)


def marks(values: np.ndarray) -> np.ndarray:
    """Two bits of each value, packed into two 64-bit numbers for each signature."""
    bits = (values & np.uint16(3)).astype(np.uint64).reshape(-1, 2, VALUES // 2)
    return np.bitwise_or.reduce(bits << (np.arange(VALUES // 2, dtype=np.uint64) * np.uint64(2)), axis=2).view(np.int64)


def mark_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many values marks differ: never more than their signatures do."""
    differ = (a ^ b).view(np.uint64)
    return np.bitwise_count((differ | (differ >> np.uint64(1))) & _PAIR_BITS).sum(axis=-1, dtype=np.int64)


def marks_near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether marks allow a distance within the threshold: true for every pair that is within it."""
    return mark_distance(a, b) <= THRESHOLD


def _listed_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Forests over the lists of one partition."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    key, ids = table["key"].to_numpy(), table["id"].to_numpy()
    mark = np.column_stack([table["mark1"].to_numpy(), table["mark2"].to_numpy()])
    order = np.lexsort((ids, key))
    key, ids, mark = key[order], ids[order], mark[order]
    starts = np.flatnonzero(np.diff(key, prepend=key[0] - 1))
    sizes = np.diff(np.append(starts, key.size))
    two = starts[sizes == 2]
    two = two[marks_near(mark[two], mark[two + 1])]
    a, b = [ids[two]], [ids[two + 1]]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
        own, names = mark[start : start + size], ids[start : start + size]
        first, second = spanning_forest(size, lambda i, others: marks_near(own[i], own[others]))
        a += [names[x] for x in first]
        b += [names[x] for x in second]
    yield link_batch(a, b)


def near_duplicates(
    docs: DataFrame, width: int = 3, percent: int = 85, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, n_shingles, component_id, kept) of every document.

    Two documents are linked when their sets of distinct word shingles have a Jaccard similarity of at least
    ``percent``; ``component_id`` is the smallest id reachable over links, and ``kept`` marks it.  The
    signature's threshold is made for 85 percent or more.  A text with fewer than ``width`` words is one
    shingle of all its words; a document without words links with nothing.  Rows with the same id are one
    document of several texts.  A null id links with nothing, has a null component and is kept.
    """
    if percent < 85:
        raise ValueError("the signature threshold finds similarities of 85 percent or more")
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "signature-join")
    docs = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for lo in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(lo, TEXTS_AT_ONCE)
                sets, owner = shingle_sets(batch["text"], width)
                size = np.bincount(owner, minlength=batch.num_rows)
                ends, names = np.cumsum(size), []
                for salt in (1, 2):
                    total = np.concatenate(([np.uint64(0)], np.cumsum(mix(sets + np.uint64(salt << 52)))))
                    names.append(pa.array((total[ends] - total[ends - size]).view(np.int64)))
                values = signatures(sets, owner, batch.num_rows)
                held = pa.array([v.tobytes() for v in values], pa.binary())
                yield pa.RecordBatch.from_arrays([batch["id"], pa.array(size), *names, held], names=["id", "size", "name1", "name2", "values"])

    rows = written(docs.mapInArrow(described, "id long, size long, name1 long, name2 long, values binary"), "described")
    name = ["name1", "name2", "size"]
    full = rows.where((F.col("size") > 0) & F.col("id").isNotNull())
    classes = written(full.groupBy(*name).agg(F.min("id").alias("class"), F.first("values").alias("values")), "classes")

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(lo, TEXTS_AT_ONCE)
                values = np.frombuffer(b"".join(part["values"].to_pylist()), np.uint16).reshape(-1, VALUES)
                mark = np.repeat(marks(values), VALUES, axis=0)
                ids = np.repeat(part["class"].to_numpy(), VALUES)
                columns = [chunk_keys(values).ravel(), ids, np.ascontiguousarray(mark[:, 0]), np.ascontiguousarray(mark[:, 1])]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "id", "mark1", "mark2"])

    lists = classes.select("class", "values").mapInArrow(listed, "key long, id long, mark1 long, mark2 long")
    in_sample = classes.where(F.pmod(F.xxhash64("class"), F.lit(SAMPLED)) == 0).select("class", "values")
    in_sample = in_sample.mapInArrow(listed, "key long, id long, mark1 long, mark2 long")
    long_lists = written(in_sample.groupBy("key").count().where(F.col("count") > LONG_LIST // SAMPLED).select("key"), "long-lists")
    whole = None
    if not long_lists.isEmpty():
        members = lists.join(long_lists, "key", "left_semi").select("key", "id")
        whole = members.join(members.groupBy("key").agg(F.min("id").alias("a")), "key").select("a", F.col("id").alias("b"))
        lists = lists.join(long_lists, "key", "left_anti")
    near = lists.repartition("key").mapInArrow(_listed_together, LINKS)
    near = written((near.union(whole) if whole else near).distinct(), "near")

    sizes = classes.groupBy(F.col("class").alias("id")).agg(F.sum("size").alias("size"))
    links = written(links_within(docs, near, sizes, width, percent), "links")

    # A document of several texts belongs to several classes, which are then linked.
    repeated = full.groupBy("id").count().where("count > 1").select("id")
    several = full.join(repeated, "id", "left_semi").join(classes.drop("values"), name).select(F.col("id").alias("a"), F.col("class").alias("b"))
    grouped = components(links.union(several)).withColumnRenamed("node", "class")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "class", "id"))
    out = rows.select("id", *name).join(classes.drop("values"), name, "left").join(grouped, "class", "left")
    out = out.select("id", F.col("size").alias("n_shingles"), component.alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: at least 85 % of their three-word shingles in common."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates(docs).withColumnRenamed("id", "doc_id")
