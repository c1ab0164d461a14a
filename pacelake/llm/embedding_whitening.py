"""Principal components and whitened coordinates of embeddings by incremental eigendecomposition.

1. Each partition starts from nothing and takes its vectors one by one: every vector, centred on the mean so
   far, is a rank-one update of the partition's spectrum (:mod:`pacelake.llm.secular_updates`).
2. Spectra are combined, eight at a time, by successive rank-one updates: one for each eigenpair of the
   smaller one, and one for the distance of the two means.
3. A Rayleigh-Ritz step makes the result exact to double precision: all vectors, centred on the exact mean, are
   projected on the basis found, and the small projected covariance is decomposed.

No task and no message holds more than one spectrum for each of a few partitions, whose size depends on the
dimension alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacelake.llm.secular_updates import rank_one_update
from pacelake.workspace import run_folder

#: Spectra that one task combines.
TOGETHER = 8
VECTORS_AT_ONCE = 8192
#: Directions with less than this share of the variance have no scale to whiten by.
FLAT = 1e-12


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Whole-number vectors as rows; a shorter vector ends in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _matrices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for lo in range(0, batch.num_rows, VECTORS_AT_ONCE):
            yield _matrix(batch.slice(lo, VECTORS_AT_ONCE)["vector"], width)


class Spectrum:
    """Count, exact sums, and eigenpairs of the scatter matrix of a set of vectors."""

    SCHEMA = "n long, sums array<decimal(38,0)>, `values` array<double>, vectors array<double>"

    def __init__(self, n: int, sums: np.ndarray, values: np.ndarray, vectors: np.ndarray):
        self.n, self.sums, self.values, self.vectors = n, sums, values, vectors

    @classmethod
    def empty(cls, width: int) -> Spectrum:
        return cls(0, np.array([0] * width, object), np.zeros(width), np.eye(width))

    @classmethod
    def read(cls, row: dict) -> Spectrum:
        width = len(row["values"])
        sums = np.array([int(s) for s in row["sums"]], object)
        return cls(row["n"], sums, np.array(row["values"]), np.array(row["vectors"]).reshape(width, width))

    def written(self) -> dict:
        return {"n": self.n, "sums": [Decimal(int(s)) for s in self.sums], "values": self.values, "vectors": self.vectors.ravel()}

    def mean(self) -> np.ndarray:
        return (self.sums / self.n).astype(float)

    def add(self, rows: np.ndarray) -> None:
        mean = self.mean() if self.n else np.zeros(rows.shape[1])
        for k, x in enumerate(rows, self.n):
            away = x - mean
            self.values, self.vectors = rank_one_update(self.values, self.vectors, away * np.sqrt(k / (k + 1)))
            mean = mean + away / (k + 1)
        self.n += len(rows)
        self.sums = self.sums + rows.astype(object).sum(axis=0)

    def combine(self, other: Spectrum) -> Spectrum:
        large, small = (self, other) if self.n >= other.n else (other, self)
        if not small.n:
            return large
        values, vectors, n = large.values, large.vectors, large.n + small.n
        apart = (small.mean() - large.mean()) * np.sqrt(large.n / n * small.n)
        for update in [apart, *(small.vectors * np.sqrt(np.maximum(small.values, 0))).T]:
            values, vectors = rank_one_update(values, vectors, update)
        return Spectrum(n, large.sums + small.sums, values, vectors)


def _combined(parts: DataFrame, merge: Callable[[Iterator[dict]], dict | None], schema: str) -> dict | None:
    """All rows merged into one, in tasks that take a few each; the last few are merged by the driver."""

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = merge(row for batch in batches for row in batch.to_pylist())
        if merged is not None:
            yield pa.RecordBatch.from_pylist([merged], schema=arrow)

    arrow = parts.limit(0).toArrow().schema
    left = parts.count()
    while left > TOGETHER:
        left = -(-left // TOGETHER)
        parts = parts.repartition(left).mapInArrow(together, schema)
    return merge(iter(parts.toArrow().to_pylist()))


def _merge_spectra(rows: Iterator[dict]) -> dict | None:
    found = None
    for row in rows:
        found = Spectrum.read(row) if found is None else found.combine(Spectrum.read(row))
    return found and found.written()


def _merge_totals(rows: Iterator[dict]) -> dict | None:
    found = None
    for row in rows:
        total = np.array(row["total"])
        found = total if found is None else found + total
    return None if found is None else {"total": found}


def _centred(rows: np.ndarray, n: int, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """n times each vector minus the sums, exactly, and the same divided by n as doubles."""
    largest = 2 * n * max(int(np.abs(rows).max(initial=0)), *(abs(s) // n + 1 for s in sums))
    kind = np.int64 if largest**2 * rows.shape[1] < 1 << 63 else object
    exact = rows.astype(kind) * n - sums.astype(kind)
    return exact, (exact / n).astype(float)


def _covariance(vectors: DataFrame, n: int, sums: np.ndarray, basis: np.ndarray, path: str) -> np.ndarray:
    """The covariance of all vectors in the coordinates of a basis, centred before multiplying."""
    width, size = basis.shape

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for rows in _matrices(batches, width):
            placed = _centred(rows, n, sums)[1] @ basis
            total += placed.T @ placed
        yield pa.RecordBatch.from_pylist([{"total": total.ravel()}], schema=pa.schema([("total", pa.list_(pa.float64()))]))

    vectors.mapInArrow(projected, "total array<double>").write.parquet(path)
    merged = _combined(vectors.sparkSession.read.parquet(path), _merge_totals, "total array<double>")
    return np.array(merged["total"]).reshape(size, size) / n


def whitened(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Each vector's whitened coordinate on the strongest principal components.

    ``vectors`` holds ``id`` and ``vector`` (array<long>, not null); a shorter vector counts as ending in zeros.  The
    mean and the components are those of the distinct vectors, so copies have no weight.  Returns (id, component,
    n, deviation, whitened, explained, identity_error): components are numbered from 1 by falling variance,
    ``n`` counts the distinct vectors, ``deviation`` is the exact sum of (n x - S)² over the dimensions with S the
    sums, ``explained`` the component's share of the variance, and ``identity_error`` how far the covariance of
    the whitened distinct vectors is from the identity.  Components without variance are left out, so one
    distinct vector, or none, gives no rows.
    """
    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "whitening")
    vectors.select("id", "vector").write.parquet(f"{folder}/vectors")
    rows = spark.read.parquet(f"{folder}/vectors")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    out = "id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if width == 0:
        return spark.createDataFrame([], out)
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
    rows.select(padded.alias("vector")).distinct().write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")

    def spectrum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Spectrum.empty(width)
        for part in _matrices(batches, width):
            own.add(part)
        if own.n:
            kinds = {"n": pa.int64(), "sums": pa.list_(pa.decimal128(38, 0)), "values": pa.list_(pa.float64()), "vectors": pa.list_(pa.float64())}
            yield pa.RecordBatch.from_pylist([own.written()], schema=pa.schema(list(kinds.items())))

    distinct.mapInArrow(spectrum, Spectrum.SCHEMA).write.parquet(f"{folder}/spectra")
    whole = Spectrum.read(_combined(spark.read.parquet(f"{folder}/spectra"), _merge_spectra, Spectrum.SCHEMA))
    n, sums = whole.n, whole.sums

    projected = _covariance(distinct, n, sums, whole.vectors, f"{folder}/projected")
    variance, turn = np.linalg.eigh(projected)
    variance, turn = variance[::-1], turn[:, ::-1]
    kept = int((variance[:components] > FLAT * np.trace(projected)).sum())
    if kept == 0:
        return spark.createDataFrame([], out)
    explained, scale = variance[:kept] / np.trace(projected), np.sqrt(variance[:kept])
    axes = whole.vectors @ turn[:, :kept]
    # Either sign is right; the largest entry is positive in every run.
    axes *= np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(kept)])
    axes /= scale
    error = float(np.abs(_covariance(distinct, n, sums, axes, f"{folder}/whitened") - np.eye(kept)).max())

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, VECTORS_AT_ONCE):
                part = batch.slice(lo, VECTORS_AT_ONCE)
                exact, centred = _centred(_matrix(part["vector"], width), n, sums)
                deviation = [Decimal(int(d)) for d in (exact * exact).sum(axis=1)]
                each = np.repeat(np.arange(part.num_rows), kept)
                columns = [
                    part["id"].take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), part.num_rows)),
                    pa.array(np.full(each.size, n)),
                    pa.array(deviation, pa.decimal128(38, 0)).take(pa.array(each)),
                    pa.array((centred @ axes).ravel()),
                    pa.array(np.tile(explained, part.num_rows)),
                    pa.array(np.full(each.size, error)),
                ]
                names = ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return rows.mapInArrow(placed, out)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whitened coordinates of all embeddings, in steps of 1/256, on their four strongest components.

    Vectors that are null or hold a null, NaN or infinite entry are left out.
    """
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", F.col("embedding").cast("array<double>").alias("x"))
    finite = F.forall("x", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    vectors = rows.where(F.col("x").isNotNull() & finite).select(
        F.col("vec_id").alias("id"), F.transform("x", lambda v: F.floor(v * 256).cast("long")).alias("vector")
    )
    found = whitened(vectors).withColumnRenamed("id", "vec_id")
    return found.withColumn("deviation", F.col("deviation").cast("long"))
