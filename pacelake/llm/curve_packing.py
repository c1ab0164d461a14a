"""Pack documents into training sequences so that similar documents share a sequence.

Each document's hashed word vector is projected to a few dimensions, and the point's position on a
Hilbert curve orders the documents: neighbours on the curve hold similar words.  Documents are
range-partitioned by that position, tokenized, and cut freely into sequences of a fixed length.
Every partition packs on its own, so no step sees more than one partition's documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacelake.llm.token_ids import encoder, tokenizer_file
from pacelake.llm.word_arrays import word_hashes
from pacelake.workspace import run_folder

#: Length of a hashed word vector, dimensions it is projected to, and bits of each on the curve.
HASHED, DIMENSIONS, BITS = 4096, 4, 12

PIECES = "id long, start long, doc_tokens long, sequence_id long, offset long, ids binary"


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position along the Hilbert curve of each row of whole-number coordinates below 2**bits."""
    x = [cells[:, i].astype(np.int64) for i in range(cells.shape[1])]
    for b in range(bits - 1, 0, -1):
        low = (1 << b) - 1
        for i in range(len(x)):
            high = (x[i] >> b) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0]) ^ swap
            if i:
                x[i] = x[i] ^ swap
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    flip = np.zeros(len(cells), np.int64)
    for b in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> b) & 1 == 1, (1 << b) - 1, 0)
    key = np.zeros(len(cells), np.int64)
    for b in range(bits - 1, -1, -1):
        for v in x:
            key = (key << 1) | (((v ^ flip) >> b) & 1)
    return key


def curve_positions(texts: pa.Array) -> np.ndarray:
    """Each text's place on the curve; texts without words are at the centre of the space."""
    projection = np.random.default_rng(7).standard_normal((HASHED, DIMENSIONS))
    hashes, bounds = word_hashes(texts)
    sums = np.zeros((len(texts), DIMENSIONS))
    full = np.flatnonzero(np.diff(bounds))
    if full.size:
        at = (hashes >> np.uint64(40)).astype(np.int64) % HASHED
        for d in range(DIMENSIONS):
            sums[full, d] = np.add.reduceat(projection[at, d], bounds[full])
        sums[full] /= np.diff(bounds)[full, None]
    return hilbert_keys(np.floor((np.tanh(2 * sums) + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64))


class _Sequences:
    """Cuts a stream of documents into sequences of ``length`` ids."""

    def __init__(self, length: int, first_id: int):
        self.length, self.sequence, self.open, self.filled = length, first_id, [], 0

    def add(self, doc: tuple, ids: bytes) -> Iterator[tuple]:
        """Take in a document; yield the pieces of every sequence that is now full."""
        at, n = 0, len(ids) // 4
        while at < n:
            take = min(n - at, self.length - self.filled)
            self.open.append((doc[0], at, n, self.sequence, self.filled, ids[4 * at : 4 * (at + take)]))
            at, self.filled = at + take, self.filled + take
            if self.filled == self.length:
                yield from self.open
                self.sequence, self.open, self.filled = self.sequence + 1, [], 0

    def finish(self) -> Iterator[tuple]:
        """The rest, dealt to sequences whose lengths are powers of two, so that none needs padding."""
        rest, self.open = self.open, []
        sizes = [1 << b for b in range(self.filled.bit_length() - 1, -1, -1) if self.filled >> b & 1]
        left, offset = (sizes.pop(0), 0) if sizes else (0, 0)
        for doc, start, n, _, _, ids in rest:
            at = 0
            while at < len(ids) // 4:
                take = min(len(ids) // 4 - at, left)
                yield doc, start + at, n, self.sequence, offset, ids[4 * at : 4 * (at + take)]
                at, left, offset = at + take, left - take, offset + take
                if not left and sizes:
                    self.sequence, left, offset = self.sequence + 1, sizes.pop(0), 0


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of about ``size`` bytes of ids."""
    held, weight = [], 0
    for row in rows:
        held.append(row)
        weight += len(row[-1])
        if weight >= size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, weight = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def pack_along_curve(
    docs: DataFrame, tokenizer: str, end_id: int, length: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece of a document in a sequence: where it starts in both, and its token ids.

    A document is its token ids, then ``end_id``.  Null and empty texts are the end id alone.  Equal
    texts lie next to each other; a large group of them is spread over partitions by id.  Every
    sequence holds ``length`` ids, except that each partition's last ids fill sequences of a power
    of two.  Columns: id, start, doc_tokens, sequence_id, offset, ids (little-endian 32-bit).
    """
    spark = docs.sparkSession
    end = int(end_id).to_bytes(4, "little")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b[0], b[1], pa.array(curve_positions(b[1]))], names=["id", "text", "place"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, spaces=False).encode
        sequences = _Sequences(length, TaskContext.get().partitionId() << 33)

        def rows() -> Iterator[tuple]:
            for batch in batches:
                for lo in range(0, batch.num_rows, 1024):
                    part = batch.slice(lo, 1024)
                    for doc, ids in zip(part[0].to_pylist(), encode(part[1].to_pylist())):
                        yield from sequences.add((doc,), ids + end)
            yield from sequences.finish()

        types = [pa.int64()] * 5 + [pa.binary()]
        yield from _batches(rows(), pa.schema(list(zip([f.split()[0] for f in PIECES.split(", ")], types))), 1 << 21)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    # The places are written once: range partitioning reads its input twice.
    staged = run_folder(spark, "curve-places")
    rows.mapInArrow(place, "id long, text string, place long").write.parquet(staged)
    ordered = spark.read.parquet(staged).repartitionByRange("place", "id").sortWithinPartitions("place", "id")
    return ordered.select("id", "text").mapInArrow(pack, PIECES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: each piece's place and a checksum of its ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = pack_along_curve(docs, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return pieces.select(
        F.col("id").alias("doc_id"),
        "start",
        F.expr("octet_length(ids) div 4").cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
