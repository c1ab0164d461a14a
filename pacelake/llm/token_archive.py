"""A compressed archive of token ids: static range asymmetric numeral system over interleaved lanes.

Documents are sorted by id and tokenized.  Each row of the archive is one segment of whole documents:

- ``first_id`` .. ``doc_ids``, ``doc_tokens``: which documents it holds and their lengths;
- ``symbols``, ``counts``: the frequency table that all of its blocks share, in units of 2**-20;
- ``blocks``: independent blocks of ids.  ``states`` holds the block's checkpoint, one decoder state
  per lane, ``words`` the 32-bit words that the lanes take in turn, and ``checksum`` the CRC-32 of
  the decoded ids.

Any block can be decoded alone from its segment's row, so readers run in parallel at any split.
Segments are written as Parquet, which gives atomic, retried writes on any shared store.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pacelake.llm.token_ids import encoder, tokenizer_file
from pacelake.workspace import run_folder

#: Precision of the frequency table, lanes of a block, ids of a block, and ids of a segment.
SCALE_BITS, LANES, BLOCK_IDS, SEGMENT_IDS = 20, 1024, 1 << 18, 1 << 20
#: Ids from here on are searched for, not looked up.
LARGEST_TABLE = 1 << 24
_LOW = np.uint64(1 << 31)
_32 = np.uint64(32)

SEGMENTS = (
    "part long, part_start long, doc_ids array<long>, doc_tokens array<long>, symbols binary, counts binary,"
    " blocks array<struct<n: long, states: binary, words: binary, checksum: long>>"
)
_ARROW = pa.schema(
    [
        ("part", pa.int64()),
        ("part_start", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_tokens", pa.list_(pa.int64())),
        ("symbols", pa.binary()),
        ("counts", pa.binary()),
        (
            "blocks",
            pa.list_(
                pa.struct([("n", pa.int64()), ("states", pa.binary()), ("words", pa.binary()), ("checksum", pa.int64())])
            ),
        ),
    ]
)


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and their frequencies, each at least one and together 2**SCALE_BITS."""
    symbols, counts = np.unique(ids, return_counts=True)
    total = 1 << SCALE_BITS
    if symbols.size > total:
        raise ValueError(f"more than {total} distinct ids in one segment")
    scaled = np.maximum(1, counts * total // max(1, ids.size))
    rest = total - int(scaled.sum())
    order = np.argsort(-scaled, kind="stable")
    if rest >= 0:
        scaled[order[:1]] += rest
    for i in order if rest < 0 else ():
        take = min(-rest, int(scaled[i]) - 1)
        scaled[i] -= take
        rest += take
        if not rest:
            break
    return symbols.astype(np.uint32), scaled.astype(np.uint32)


def encode_block(at: np.ndarray, counts: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode symbols given by their place in the table; returns lane states and the shared words."""
    lanes = min(LANES, at.size)
    states, out = np.full(lanes, _LOW), []
    bits = np.uint64(SCALE_BITS)
    for lo in range((at.size - 1) // lanes * lanes, -1, -lanes):
        s = at[lo : lo + lanes]
        x, f = states[: s.size], counts[s]
        full = x >= f << np.uint64(63 - SCALE_BITS)
        out.append((x[full] & np.uint64(0xFFFFFFFF)).astype(np.uint32))
        x = np.where(full, x >> _32, x)
        high = x // f
        states[: s.size] = (high << bits) + (x - high * f) + starts[s]
    return states, np.concatenate(out[::-1]) if out else np.zeros(0, np.uint32)


def decode_block(n: int, states: np.ndarray, words: np.ndarray, table: tuple[np.ndarray, ...]) -> np.ndarray:
    """The ``n`` symbols of one block as places in the table."""
    slots, counts, starts = table
    states, out, at, lanes = states.copy(), np.empty(n, np.int64), 0, min(LANES, n)
    mask, bits = np.uint64((1 << SCALE_BITS) - 1), np.uint64(SCALE_BITS)
    for lo in range(0, n, max(1, lanes)):
        x = states[: min(lanes, n - lo)]
        slot = x & mask
        s = slots[slot]
        out[lo : lo + s.size] = s
        x = counts[s] * (x >> bits) + slot - starts[s]
        low = np.flatnonzero(x < _LOW)
        x[low] = (x[low] << _32) | words[at : at + low.size]
        at += low.size
        states[: s.size] = x
    return out


def _table(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    counts = counts.astype(np.uint64)
    return counts, np.cumsum(counts) - counts


def encode_segment(ids: np.ndarray) -> tuple[bytes, bytes, list[dict]]:
    """The frequency table and the blocks of one segment."""
    symbols, scaled = frequency_table(ids)
    counts, starts = _table(scaled)
    # A table of places is many times faster than a search, but must not grow with a stray large id.
    if symbols.size and symbols[-1] < LARGEST_TABLE:
        places = np.zeros(int(symbols[-1]) + 1, np.int64)
        places[symbols] = np.arange(symbols.size)
        at = places[ids]
    else:
        at = np.searchsorted(symbols, ids)
    blocks = []
    for lo in range(0, ids.size, BLOCK_IDS):
        part = ids[lo : lo + BLOCK_IDS]
        states, words = encode_block(at[lo : lo + BLOCK_IDS], counts, starts)
        blocks.append(
            {"n": part.size, "states": states.tobytes(), "words": words.tobytes(), "checksum": zlib.crc32(part.tobytes())}
        )
    return zlib.compress(symbols.tobytes()), zlib.compress(scaled.tobytes()), blocks


def decode_segment(symbols: bytes, counts: bytes, blocks: list[dict]) -> np.ndarray:
    """The ids of one segment; fails when a block does not match its checksum."""
    names = np.frombuffer(zlib.decompress(symbols), np.uint32)
    counts, starts = _table(np.frombuffer(zlib.decompress(counts), np.uint32))
    table = np.repeat(np.arange(names.size), counts.astype(np.int64)), counts, starts
    out = []
    for b in blocks:
        states, words = np.frombuffer(b["states"], np.uint64), np.frombuffer(b["words"], np.uint32)
        ids = names[decode_block(b["n"], states, words, table)]
        if zlib.crc32(ids.tobytes()) != b["checksum"]:
            raise ValueError("a block of the token archive does not match its checksum")
        out.append(ids)
    return np.concatenate(out) if out else np.zeros(0, np.uint32)


def write_archive(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Tokenize all documents and write them to ``path`` in ascending id order.

    A document is its token ids, then ``end_id``; null and empty texts are the end id alone.  Equal
    ids keep no set order; null ids come first.
    """
    end = int(end_id).to_bytes(4, "little")

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(tokenizer, spaces=True).encode, TaskContext.get().partitionId()
        docs, held, size, start = [], [], 0, 0

        def segment() -> pa.RecordBatch:
            symbols, counts, blocks = encode_segment(np.frombuffer(b"".join(held), np.uint32))
            row = [part, start, docs, [len(x) // 4 for x in held], symbols, counts, blocks]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, _ARROW.types)], schema=_ARROW)

        for batch in batches:
            for lo in range(0, batch.num_rows, 1024):
                cut = batch.slice(lo, 1024)
                for doc, ids in zip(cut[0].to_pylist(), encode(cut[1].to_pylist())):
                    docs.append(doc)
                    held.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= SEGMENT_IDS:
                        yield segment()
                        docs, held, size, start = [], [], 0, start + size
        if docs:
            yield segment()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(segments, SEGMENTS).write.parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived document: id, start (ids of all documents before it), n_tokens and ids."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode_segment(row["symbols"], row["counts"], row["blocks"]).tobytes()
                lengths = np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(lengths)
                starts = ends - lengths
                texts = [ids[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())]
                columns = [
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(starts + row["part_start"] + row["before"]),
                    pa.array(lengths),
                    pa.array(texts, pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "start", "n_tokens", "ids"])

    segments = spark.read.schema(SEGMENTS).parquet(path)
    # One row per written partition: how many ids the partitions before it hold.
    sizes = segments.select("part", F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    totals = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return segments.join(F.broadcast(before), "part").mapInArrow(documents, "id long, start long, n_tokens long, ids binary")


def archived_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all documents, read the archive back, and return each one's place and checksum from it."""
    path = run_folder(spark, "token-archive")
    write_archive(spark.read.parquet(f"{data_dir}/documents.parquet"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_archive(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
