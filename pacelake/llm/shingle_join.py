"""Group documents whose sets of word shingles have a Jaccard similarity of at least a threshold.

A size-aware heavy-light join.  Documents with equal sets are one class, compared once.

- **Light sets** are so small that two similar ones share a large subset of fixed size.  Each lists
  the hashes of its subsets of that size; equal hashes are links, without any verification.
- **Heavy sets** put a short prefix of their shingles into inverted lists, frequent shingles last.
  Two similar sets always meet in some list, and each such pair is verified on the full sets.

The boundary is the largest size at which listing subsets costs less than scanning lists.

Every set carries two bits of each of 64 minimum hashes.  Marks that differ in more values than similar sets
do, but once in a billion pairs, rule a pair out before its sets are fetched.

A list of many near copies is not compared pair by pair.  Its members that may be similar are joined by a
spanning forest; the clusters that all lists make are then compared exactly by their full sets, and again
only links that join something are kept (:mod:`pacelake.llm.set_links`).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacelake.llm.link_components import components
from pacelake.llm.set_links import TEXTS_AT_ONCE, links_within, shingle_sets, spanning_forest
from pacelake.llm.signature_join import VALUES, mark_distance, marks, signatures
from pacelake.llm.word_arrays import mix
from pacelake.workspace import run_folder

#: A frequent shingle occurs in at least so many documents, and in so many of each 100,000.  The second bounds
#: the list of frequent shingles: it holds at most 25,000 times as many as an average document.
FREQUENT_IN = 4
#: Shingles are counted in so many shares, each by one task.
SHARES = 1024
#: Verifying a candidate from a list costs about as much as this many hashes listed.
VERIFY_COST = 12


def least_overlap(n: int, m: int, percent: int) -> int:
    """Fewest common members with which sets of these sizes are similar."""
    return -(-percent * (n + m) // (100 + percent))


def prefix_length(n, percent: int):
    """How many members of a set of size n must be listed so that every similar set shares one."""
    return n - -(-percent * n // 100) + 1


def _subsets(n: int, percent: int, boundary: int) -> list[tuple[int, int]]:
    """For a light set of size n: each partner size m, and the size of the subset they must share."""
    sizes = range(-(-percent * n // 100), min(boundary, n * 100 // percent) + 1)
    return [(m, least_overlap(n, m, percent)) for m in sizes if least_overlap(n, m, percent) <= min(n, m)]


def light_boundary(percent: int) -> int:
    """Largest set size whose subsets cost less to list than its prefix costs to scan and verify."""
    n = 1
    while sum(comb(n + 1, o) for _, o in _subsets(n + 1, percent, 2 * n + 2)) <= VERIFY_COST * prefix_length(n + 1, percent):
        n += 1
    return n


def mark_limit(percent: int) -> int:
    """The distance of marks that similar sets exceed less than once in a billion pairs."""
    differ = 1 - percent / 100
    left = 1.0
    for limit in range(VALUES):
        left -= comb(VALUES, limit) * differ**limit * (1 - differ) ** (VALUES - limit)
        if left < 1e-9:
            return limit
    return VALUES


def _short_names(sets: np.ndarray) -> np.ndarray:
    """The upper 32 of each shingle's 50 bits, by which frequent shingles are counted."""
    return (sets >> np.uint64(18)).astype(np.uint32).view(np.int32)


def frequent_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """Sorted short names of the shingles that are frequent among all texts of (id, text)."""
    least = max(FREQUENT_IN, -(-FREQUENT_IN * docs.count() // 100_000))
    shares = np.arange(SHARES + 1) * (2**32 // SHARES) - 2**31

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, TEXTS_AT_ONCE):
                names = np.sort(_short_names(shingle_sets(batch[0].slice(lo, TEXTS_AT_ONCE), width)[0]))
                ends = np.searchsorted(names, shares).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(names))
                rows = pa.RecordBatch.from_arrays([pa.array(np.arange(SHARES, dtype=np.int32)), lists], names=["share", "names"])
                yield rows.filter(pa.array(np.diff(ends) > 0))

    def counted(share: pa.Table) -> pa.Table:
        names, times = np.unique(share["names"].combine_chunks().flatten().to_numpy(), return_counts=True)
        return pa.table({"name": names[times >= least]})

    found = docs.select("text").mapInArrow(dealt, "share int, names array<int>").groupBy("share").applyInArrow(counted, "name int")
    return np.sort(found.toArrow()["name"].to_numpy())


def _postings(sets: np.ndarray, owner: np.ndarray, size: np.ndarray, frequent: np.ndarray, percent: int, boundary: int):
    """Text, key, place in the text's order and kind (0: list, else the smaller partner's size) of each posting."""
    names = _short_names(sets)
    at = np.minimum(np.searchsorted(frequent, names), max(0, frequent.size - 1))
    late = (frequent[at] == names) if frequent.size else np.zeros(sets.size, bool)
    order = np.lexsort((sets, late, owner))
    sets, of = sets[order], owner[order]
    first = np.cumsum(size) - size
    place = np.arange(sets.size) - first[of]
    listed = (place < prefix_length(size[of], percent)) & (size[of] * 100 >= percent * (boundary + 1))
    out = [(of[listed], sets[listed], place[listed], np.zeros(int(listed.sum()), np.int64))]
    mixed = mix(sets)
    for t in np.flatnonzero((size > 0) & (size <= boundary)):
        own = mixed[first[t] : first[t] + size[t]]
        n = int(size[t])
        for m, overlap in _subsets(n, percent, boundary):
            dropped = np.array(list(combinations(range(n), n - overlap)), np.int64).reshape(comb(n, overlap), n - overlap)
            salt = np.uint64(min(n, m) * 1000 + max(n, m))
            keys = mix(own.sum(dtype=np.uint64) - own[dropped].sum(axis=1, dtype=np.uint64) + salt)
            keys = (keys >> np.uint64(2)) | np.uint64(1 << 62)  # apart from the 50-bit keys of lists
            same = np.full(keys.size, t), keys, np.zeros(keys.size, np.int64), np.full(keys.size, min(n, m))
            out.append(same)
    return [np.concatenate(c) for c in zip(*out)]


LISTED = "id long, key long, mark1 long, mark2 long, about long"
CANDIDATES = "a long, b long, sure boolean"


def _about(size: np.ndarray, place: np.ndarray, kind: np.ndarray) -> np.ndarray:
    """A posting's set size, place and kind in one number, which sorts by size."""
    return (size.astype(np.int64) << 32) | (place.astype(np.int64) << 8) | kind.astype(np.int64)


def _listed_together(percent: int):
    """Links that join the members of each list: sure ones of light sets, and pairs of heavy sets to be verified."""
    limit = mark_limit(percent)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        key, ids, about = (table[c].to_numpy() for c in ("key", "id", "about"))
        order = np.lexsort((ids, about >> 32, key))
        key, ids, about = key[order], ids[order], about[order]
        mark = np.column_stack([table["mark1"].to_numpy(), table["mark2"].to_numpy()])[order]
        size, place, kind = about >> 32, (about >> 8) & 0xFFFFFF, about & 0xFF
        starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        lengths = np.diff(np.append(starts, key.size))

        # Equal subsets: every member is similar to the smallest set, if that has the size the key stands for.
        first = np.repeat(starts, lengths)
        sure = (kind > 0) & (size[first] == kind) & (size[first] * 100 >= percent * size) & (ids != ids[first])
        a, b = [ids[first][sure]], [ids[sure]]

        def near(i, others):
            both = size[i] + size[others]
            spare = both - 2 * -(-percent * both // (100 + percent))
            small, large = np.minimum(size[i], size[others]), np.maximum(size[i], size[others])
            may_be = (small * 100 >= percent * large) & (place[i] + place[others] <= spare)
            return may_be & (mark_distance(mark[i], mark[others]) <= limit)

        heavy = kind[starts] == 0
        two = starts[heavy & (lengths == 2)]
        two = two[near(two, two + 1)]
        a.append(ids[two])
        b.append(ids[two + 1])
        for start, length in zip(starts[heavy & (lengths > 2)], lengths[heavy & (lengths > 2)]):
            left, right = spanning_forest(length, lambda i, others: near(start + i, start + others))
            a += [ids[start + x] for x in left]
            b += [ids[start + x] for x in right]
        left, right = np.concatenate(a), np.concatenate(b)
        known = np.arange(left.size) < int(sure.sum())
        pairs = np.unique(np.column_stack([np.minimum(left, right), np.maximum(left, right), known]), axis=0)
        columns = [pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.array(pairs[:, 2].astype(bool))]
        yield pa.RecordBatch.from_arrays(columns, names=["a", "b", "sure"])

    return join


def similar_groups(
    docs: DataFrame, width: int = 4, percent: int = 85, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, n_shingles, component_id) of every document.

    ``component_id`` is the smallest id reachable over links of similar documents.  A text with fewer
    than ``width`` words is one shingle of all its words.  Documents without words link with nothing.
    Rows with the same id are one document of several texts; a null id links with nothing and has a
    null component.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "shingle-join")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    boundary = light_boundary(percent)

    # They set only the order of shingles, which changes the cost, never the result.
    frequent = spark.sparkContext.broadcast(frequent_shingles(docs, width))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for lo in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(lo, TEXTS_AT_ONCE)
                sets, owner = shingle_sets(batch[1], width)
                size = np.bincount(owner, minlength=batch.num_rows)
                names = []
                for salt in (1, 2):
                    total = np.concatenate(([np.uint64(0)], np.cumsum(mix(sets + np.uint64(salt << 52)))))
                    ends = np.cumsum(size)
                    names.append(pa.array((total[ends] - total[ends - size]).view(np.int64)))
                mark = marks(signatures(sets, owner, batch.num_rows))
                of, key, place, kind = _postings(sets, owner, size, frequent.value, percent, boundary)
                order = np.argsort(of, kind="stable")
                offsets = pa.array(np.concatenate(([0], np.cumsum(np.bincount(of, minlength=batch.num_rows)))).astype(np.int32))
                postings = [key[order].view(np.int64), _about(size[of], place, kind)[order]]
                lists = [pa.ListArray.from_arrays(offsets, pa.array(c)) for c in postings]
                yield pa.RecordBatch.from_arrays(
                    [batch[0], pa.array(size), *names, *[pa.array(np.ascontiguousarray(m)) for m in mark.T], *lists],
                    names=["id", "size", "name1", "name2", "mark1", "mark2", "key", "about"],
                )

    schema = "id long, size long, name1 long, name2 long, mark1 long, mark2 long, key array<long>, about array<long>"
    docs.mapInArrow(described, schema).write.parquet(f"{folder}/described")
    rows = spark.read.parquet(f"{folder}/described")
    name = ["name1", "name2", "size"]
    full = rows.where((F.col("size") > 0) & F.col("id").isNotNull())
    classes = full.groupBy(*name).agg(F.min("id").alias("class"))
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")

    # Only each class's smallest document takes part in lists.
    leaders = full.join(classes.select(*name, F.col("class").alias("id")), [*name, "id"], "left_semi")
    postings = leaders.select("id", "mark1", "mark2", F.explode(F.arrays_zip("key", "about")).alias("p"))
    postings = postings.select("id", "p.key", "mark1", "mark2", "p.about")
    joined = postings.repartition("key").mapInArrow(_listed_together(percent), CANDIDATES)
    joined.distinct().write.parquet(f"{folder}/joined")
    joined = spark.read.parquet(f"{folder}/joined")
    sizes = leaders.groupBy("id").agg(F.sum("size").alias("size"))
    links_within(docs, joined.where(~F.col("sure")).select("a", "b"), sizes, width, percent).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links").union(joined.where("sure").select("a", "b"))

    # A document of several texts belongs to several classes, which are then linked.
    several = full.join(classes, name).where(F.col("id") != F.col("class")).select(F.col("id").alias("a"), F.col("class").alias("b"))
    repeated = full.groupBy("id").count().where("count > 1").select("id")
    several = several.join(repeated, several["a"] == repeated["id"], "left_semi")
    found = components(links.union(several)).withColumnRenamed("node", "class")
    return (
        rows.select("id", *name)
        .join(classes, name, "left")
        .join(found, "class", "left")
        .select(
            "id",
            F.col("size").alias("n_shingles"),
            F.when(F.col("id").isNull(), None).otherwise(F.coalesce("component", "class", "id")).alias("component_id"),
        )
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of all documents that share at least 85 % of their four-word shingles."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return similar_groups(docs).withColumnRenamed("id", "doc_id")
