"""Find short test items inside long documents, to keep benchmarks out of training data.

An item counts as contained when a document holds at least 80 % of its five-word shingles.  Items are
partitioned by their number of shingles.  Each partition keeps, of every item, as many of the smallest
shingle hashes as a document that holds 80 % of the shingles cannot all miss.  So a document is
compared only with items that share one of these minimum hashes, and no contained item is lost.
Every such pair is then verified on the words themselves.

Words are runs of letters and digits; case and marks do not count.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacelake.llm.word_arrays import shingle_hashes, word_hashes

WIDTH, SHARE = 5, 0.8
#: Items looked for in one pass; more items take more passes over the texts.
ITEMS_PER_PASS = 50_000

_WORD = re.compile(r"[^\x00-/:-@\[-`{-\x7f]+")


def _shingles(text: str, width: int) -> set[str]:
    words = _WORD.findall(text)
    return {" ".join(words[i : i + width]) for i in range(len(words) - width + 1)}


class ItemIndex:
    """Minimum hashes of a bounded set of items, by shingle width and size partition.

    Items of fewer than five words are one shingle of all their words; items without words are
    never found.
    """

    def __init__(self, items: list[tuple[int, str | None]]):
        texts = pc.utf8_lower(pa.array([t or "" for _, t in items], pa.string()))
        hashes, bounds = word_hashes(texts, marks=False)
        self.shingles: dict[int, tuple[int, set[str]]] = {}
        found: dict[int, list[tuple[int, int]]] = {}
        for i, (count, text) in enumerate(zip(np.diff(bounds).tolist(), texts.to_pylist())):
            if not count:
                continue
            width = min(WIDTH, count)
            self.shingles[i] = (width, _shingles(text, width))
            own = np.unique(shingle_hashes(hashes[bounds[i] : bounds[i + 1]], np.array([0, count]), width)[0])
            largest = (1 << own.size.bit_length()) - 1  # of the item's size partition
            kept = largest - int(np.ceil(SHARE * largest)) + 1
            found.setdefault(width, []).extend((int(h), i) for h in own[:kept])
        self.ids = [i for i, _ in items]
        self.minima = {}
        for width, pairs in found.items():
            pairs.sort()
            keys = np.array([h for h, _ in pairs], np.uint64)
            maybe = np.zeros(1 << 20, bool)
            maybe[keys >> np.uint64(44)] = True
            self.minima[width] = maybe, keys, np.array([i for _, i in pairs])

    def search(self, texts: pa.Array) -> list[list[dict]]:
        """For each text, the items it contains and the share of their shingles."""
        texts = pc.utf8_lower(pc.fill_null(texts, ""))
        hashes, bounds = word_hashes(texts, marks=False)
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        for width, (maybe, keys, items) in self.minima.items():
            own, owner = shingle_hashes(hashes, bounds, width)
            hit = maybe[own >> np.uint64(44)]
            own, owner = own[hit], owner[hit]
            first, last = np.searchsorted(keys, own), np.searchsorted(keys, own, side="right")
            pairs = {(int(t), int(i)) for t, a, b in zip(owner, first, last) for i in items[a:b]}
            held, text = set(), -1
            for t, i in sorted(pairs):
                if t != text:
                    held, text = _shingles(texts[t].as_py(), width), t
                wanted = self.shingles[i][1]
                shared = len(wanted & held)
                if shared >= SHARE * len(wanted):
                    out[t].append({"item_id": self.ids[i], "share": shared / len(wanted)})
        return out


def _searcher(index: Broadcast):
    @F.arrow_udf("array<struct<item_id: long, share: double>>")
    def search(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("share", pa.float64())]))
        parts = [index.value.search(texts.slice(lo, 1024)) for lo in range(0, len(texts), 1024)]
        return pa.array([row for part in parts for row in part], kind)

    return search


def contained_items(items: DataFrame, text: Column, item_id: str = "item_id", item_text: str = "text") -> Column:
    """For a text column, the array of (item_id, share) of the items each text contains.

    A null text contains nothing.
    """
    spark = items.sparkSession
    items = items.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).cast("string").alias("text"))
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    found = []
    for p in range(passes):
        rows = items if passes == 1 else items.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == p)
        index = spark.sparkContext.broadcast(ItemIndex([tuple(r) for r in rows.collect()]))
        found.append(_searcher(index)(text.cast("string")))
    return F.concat(*found) if passes > 1 else found[0]


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the share of its shingles found there."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = docs.select("doc_id", contained_items(items, F.col("text")).alias("found"))
    return found.select("doc_id", F.inline("found"))
