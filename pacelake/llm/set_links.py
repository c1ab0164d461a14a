"""Exact links between similar documents within candidate clusters, kept as spanning forests.

A caller finds pairs that may be similar and passes enough of them to connect every pair that is.  Their
components are clusters, and no link leaves a cluster.  The members of a cluster are compared by their full
sets of word shingles, in blocks of a bounded size, and only links that join something are returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacelake.llm.link_components import components
from pacelake.llm.word_arrays import distinct_per_text, shingle_hashes, word_hashes
from pacelake.workspace import run_folder

#: The documents of a cluster, and the shingles of their sets, that one task compares with each other or
#: with as many others; shingles are counted so many at a time.
BLOCK, BLOCK_SHINGLES, COLUMNS = 2048, 2_000_000, 4096
TEXTS_AT_ONCE = 1024


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each text as 50-bit hashes, and each one's text."""
    return distinct_per_text(*shingle_hashes(*word_hashes(texts), width, short=True))


def spanning_forest(size: int, near) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that join what is near; ``near(i, others)`` tells which of the others are near i."""
    left, waiting, a, b = np.arange(size), [], [], []
    while left.size:
        if not waiting:
            waiting, left = [left[0]], left[1:]
        i = waiting.pop()
        found = near(i, left)
        if found.any():
            b.append(left[found])
            a.append(np.full(b[-1].size, i))
            waiting.extend(b[-1])
            left = left[~found]
    return a, b


LINKS = "a long, b long"


def link_batch(a: list[np.ndarray], b: list[np.ndarray]) -> pa.RecordBatch:
    pairs = np.concatenate((np.concatenate([*a, np.zeros(0, np.int64)]), np.concatenate([*b, np.zeros(0, np.int64)]))).reshape(2, -1)
    pairs = np.unique(np.sort(pairs, axis=0), axis=1)
    return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])


def _similar_links(ids: np.ndarray, sets: list[np.ndarray], side: np.ndarray, percent: int) -> tuple[list, list]:
    """A forest of the similar pairs among documents, exactly by their full sets.

    With two sides, only pairs across them are needed; those within a side are compared elsewhere.
    """
    size = np.array([s.size for s in sets])
    shingles, column = np.unique(np.concatenate(sets), return_inverse=True)
    shared = np.bincount(column, minlength=shingles.size) > 1
    held = shared[column]
    row, column = np.repeat(np.arange(size.size), size)[held], (np.cumsum(shared) - 1)[column[held]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((size.size, size.size), np.float32)
    for low in range(0, int(shared.sum()), COLUMNS):
        lo, hi = np.searchsorted(column, (low, low + COLUMNS))
        members = np.zeros((size.size, min(COLUMNS, int(shared.sum()) - low)), np.float32)
        members[row[lo:hi], column[lo:hi] - low] = 1
        common += members @ members.T
    across = side.min() != side.max()

    def similar(i: int, others: np.ndarray) -> np.ndarray:
        enough = common[i, others].astype(np.int64) * (100 + percent) >= percent * (size[i] + size[others])
        return enough & (side[others] != side[i]) if across else enough

    a, b = spanning_forest(size.size, similar)
    return [ids[x] for x in a], [ids[x] for x in b]


def _compared(width: int, percent: int):
    """Exact links within each block pair of clusters; a partition holds whole block pairs, sorted."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def finish() -> pa.RecordBatch:
            ids, sides, sets = (list(c) for c in zip(*[row[1:] for row in held]))
            return link_batch(*_similar_links(np.array(ids), sets, np.array(sides), percent))

        for whole in batches:
            for lo in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(lo, TEXTS_AT_ONCE)
                sets, owner = shingle_sets(batch["text"], width)
                ends = np.searchsorted(owner, np.arange(batch.num_rows + 1))
                groups = zip(batch["cluster"].to_pylist(), batch["left"].to_pylist(), batch["right"].to_pylist())
                for i, (group, doc, side) in enumerate(zip(groups, batch["id"].to_pylist(), batch["side"].to_pylist())):
                    if held and held[-1][0] != group:
                        yield finish()
                        held = []
                    held.append((group, doc, side, sets[ends[i] : ends[i + 1]]))
        if held:
            yield finish()

    return compare


def links_within(docs: DataFrame, near: DataFrame, sizes: DataFrame, width: int, percent: int) -> DataFrame:
    """(a, b): links that join all similar documents (id, text) of the clusters that ``near`` (a, b) makes.

    ``sizes`` holds each document's (id, size), the number of its shingles.
    """
    folder = run_folder(docs.sparkSession, "clusters")
    found = components(near)
    heads = found.select(F.col("component").alias("node"), "component").distinct()
    members = found.unionByName(heads).select(F.col("node").alias("id"), F.col("component").alias("cluster"))
    members.join(sizes, "id").write.parquet(folder)
    clusters = docs.sparkSession.read.parquet(folder)
    # Members are dealt to blocks; every pair of a cluster's blocks is compared in a task of its own.
    needed = F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("size") / BLOCK_SHINGLES)
    blocks = clusters.groupBy("cluster").agg(F.ceil(needed).cast("int").alias("blocks"))
    dealt = clusters.join(blocks, "cluster").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    pairs = dealt.select("id", "cluster", "own", others).select(
        "id", "cluster", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"), F.col("own").alias("side")
    )
    # The list of clusters grows with the documents, so it is never broadcast.
    texts = docs.join(pairs.hint("merge"), "id").repartition("cluster", "left", "right").sortWithinPartitions("cluster", "left", "right")
    return texts.mapInArrow(_compared(width, percent), LINKS)
