"""Exact top-k search by inner product, with pruning by vector length and by partial sums.

Vectors are rotated so that the first dimensions hold as much of their length as possible.  Every
partition goes through its vectors from the longest to the shortest.  A query drops out as soon as
its length times the next vector's length cannot reach its k-th best score.  For the others, the sum
over the first dimensions plus the product of the remaining lengths (Cauchy-Schwarz) bounds the
score, and only vectors that can still enter a query's best k are scored exactly.

Queries are taken in blocks of a fixed size, which are broadcast; each block is one pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pacelake.workspace import run_folder

#: Queries broadcast at once, vectors scored together, and longest vectors that give first scores.
QUERIES_PER_PASS, VECTORS_AT_ONCE, LONGEST_FIRST = 8192, 1024, 2048
#: Share of the dimensions in the partial sums.
LEADING = 0.5

#: Sums of whole numbers below this are exact in double precision.
EXACT_BELOW = float(1 << 53)

BEST = "query_id long, vec_id long, score long"


def _matrix(column: pa.Array) -> np.ndarray:
    """The whole-number vectors of an array column as rows; shorter ones end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), int(lengths.max(initial=0))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _widened(rows: np.ndarray, width: int) -> np.ndarray:
    return np.pad(rows, ((0, 0), (0, width - rows.shape[1])))


class QueryBlock:
    """Queries with their rotated halves and the best scores found so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray, k: int):
        self.ids, self.vectors, self.rotation, self.k = ids, vectors, rotation, k
        self.lead = max(1, int(LEADING * rotation.shape[1]))
        self.length = np.linalg.norm(vectors, axis=1)
        self.front, self.rest = self._split(vectors)
        self.least = np.full(len(ids), -np.inf)

    def _split(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        turned = rows @ self.rotation
        return turned[:, : self.lead], np.linalg.norm(turned[:, self.lead :], axis=1)

    def search(self, chunks: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best k of vectors that come longest first: query's place, vector's id, score."""
        best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        least = self.least.copy()
        for ids, rows in chunks:
            rows = _widened(rows, self.vectors.shape[1])
            longest = float(np.linalg.norm(rows, axis=1).max(initial=0))
            slack = 1e-9 * (1 + self.length * longest)
            open_ = np.flatnonzero(self.length * longest + slack >= least)
            if not open_.size:
                break
            front, rest = self._split(rows)
            bound = self.front[open_] @ front.T + np.outer(self.rest[open_], rest) + slack[open_, None]
            q, v = np.nonzero(bound >= least[open_, None])
            if 4 * q.size > bound.size:
                score = (self.vectors[open_] @ rows.T)[q, v]
            else:
                score = np.einsum("ij,ij->i", self.vectors[open_[q]], rows[v])
            q = open_[q]
            score = self._exact(score, q, rows, v)
            use = (score >= least[q]) & (self.ids[q] != ids[v])
            new = q[use], ids[v[use]], score[use]
            best = self._top(*(np.concatenate(c) for c in zip(best, new)))
            full = np.flatnonzero(np.bincount(best[0], minlength=len(self.ids)) == self.k)
            last = np.searchsorted(best[0], full, side="right") - 1
            least[full] = np.maximum(least[full], best[2][last])
        return best

    def _exact(self, score: np.ndarray, q: np.ndarray, rows: np.ndarray, v: np.ndarray) -> np.ndarray:
        """Scores as whole numbers; those of long vectors are added up again, as double precision rounds them."""
        if np.abs(score).max(initial=0) >= 2.0**63:
            raise OverflowError("an inner product does not fit a long")
        whole = np.rint(score).astype(np.int64)
        large = np.flatnonzero(self.length[q] * np.linalg.norm(rows, axis=1)[v] >= EXACT_BELOW)
        if large.size:
            whole[large] = (self.vectors[q[large]].astype(np.int64) * rows[v[large]].astype(np.int64)).sum(axis=1)
        return whole

    def _top(self, q: np.ndarray, ids: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order = np.lexsort((ids, -score, q))
        q, ids, score = q[order], ids[order], score[order]
        keep = np.arange(q.size) - np.searchsorted(q, q) < self.k
        return q[keep], ids[keep], score[keep]


def _rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of all rows, by falling singular value, from the summed products of components."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = _widened(_matrix(batch[0]), width)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], names=["at", "total"])

    sums = vectors.select("vector").mapInArrow(products, "at long, total double").groupBy("at").agg(F.sum("total").alias("total"))
    table = sums.orderBy("at").toArrow()
    return np.linalg.eigh(table["total"].to_numpy().reshape(width, width))[1][:, ::-1].copy()


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest inner products of each query with other vectors, ties to the smaller id.

    Both tables hold ``id`` (long) and ``vector`` (array<bigint>).  A query's own id is left out.
    Scores are exact; the job fails if one does not fit a long.
    Returns query_id, rank (from 1), vec_id, score; fewer than ``k`` rows if there are fewer vectors.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "inner-products")
    squares = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    vectors.select("id", "vector", squares.alias("square")).write.parquet(f"{folder}/vectors")
    rows = spark.read.parquet(f"{folder}/vectors")
    width = max(rows.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    ordered = rows.repartition("id").sortWithinPartitions(F.desc("square"))
    rotation = _rotation(rows, width)
    longest = rows.orderBy(F.desc("square"), "id").limit(LONGEST_FIRST).select("id", "vector").toArrow().combine_chunks()
    passes = max(1, -(-queries.count() // QUERIES_PER_PASS))
    for p in range(passes):
        block = queries.select("id", "vector").where(F.pmod(F.xxhash64("id"), F.lit(passes)) == p).toArrow().combine_chunks()
        wanted = _widened(_matrix(block["vector"].combine_chunks()), width) if len(block) else np.zeros((0, width))
        state = QueryBlock(block["id"].to_numpy(), wanted, rotation, k)
        if len(longest):
            head = longest["id"].to_numpy(), _matrix(longest["vector"].combine_chunks())
            q, _, score = state.search(iter([head]))
            full = np.flatnonzero(np.bincount(q, minlength=len(block)) == k)
            state.least[full] = score[np.searchsorted(q, full, side="right") - 1]
        shared = spark.sparkContext.broadcast(state)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            def chunks() -> Iterator[tuple[np.ndarray, np.ndarray]]:
                for batch in batches:
                    for lo in range(0, batch.num_rows, VECTORS_AT_ONCE):
                        part = batch.slice(lo, VECTORS_AT_ONCE)
                        yield part[0].to_numpy(), _matrix(part[1])

            q, ids, score = shared.value.search(chunks())
            columns = [pa.array(shared.value.ids[q]), pa.array(ids), pa.array(score)]
            yield pa.RecordBatch.from_arrays(columns, names=["query_id", "vec_id", "score"])

        ordered.select("id", "vector").mapInArrow(search, BEST).write.mode("append").parquet(f"{folder}/best")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    best = spark.read.schema(BEST).parquet(f"{folder}/best").withColumn("rank", rank)
    return best.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth embedding with all others, in steps of 1/64.

    Vectors that are null or hold a null, NaN or infinite component take no part.
    """
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", F.col("embedding").cast("array<double>").alias("x"))
    finite = F.forall("x", lambda v: F.coalesce(v.between(-1e300, 1e300), F.lit(False)))
    vectors = rows.where(F.col("x").isNotNull() & finite).select(
        F.col("vec_id").alias("id"), F.transform("x", lambda v: F.floor(v * 64).cast("bigint")).alias("vector")
    )
    return top_inner_products(vectors, vectors.where(F.col("id") % 20 == 0), k=20)
