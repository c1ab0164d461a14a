"""Whitened embeddings against a direct eigendecomposition, and the rank-one updates against numpy's."""

from __future__ import annotations

import numpy as np
import pytest

from pacelake.llm import embedding_whitening
from pacelake.llm.embedding_whitening import Spectrum, whitened, whitened_embeddings
from pacelake.llm.secular_updates import rank_one_update


def test_rank_one_updates_keep_exact_eigenpairs():
    rng = np.random.default_rng(5)
    for trial in range(60):
        d = int(rng.integers(1, 20))
        values, vectors, matrix = np.zeros(d), np.eye(d), np.zeros((d, d))
        for step in range(40):
            v = rng.normal(size=d) * 10.0 ** rng.integers(-3, 4)
            if step % 4 == 1:
                v = np.round(v) * (rng.random(d) < 0.3)  # ties, zeros and repeated directions
            if step % 7 == 3:
                v = vectors[:, -1] * 2.5
            values, vectors = rank_one_update(values, vectors, v)
            matrix += np.outer(v, v)
        scale = max(values[-1], 1e-300)
        assert np.abs(vectors.T @ vectors - np.eye(d)).max() < 1e-12
        assert np.abs((vectors * values) @ vectors.T - matrix).max() < 1e-12 * scale


def test_spectra_of_parts_combine_to_that_of_the_whole():
    rows = np.random.default_rng(6).integers(-50, 50, (90, 7))
    parts = [Spectrum.empty(7) for _ in range(3)]
    for part, own in zip(parts, (rows[:1], rows[1:30], rows[30:])):
        part.add(own)
    whole = parts[0].combine(parts[1]).combine(parts[2])
    assert whole.n == 90 and list(whole.sums) == list(rows.sum(axis=0))
    assert np.allclose((whole.vectors * whole.values) @ whole.vectors.T, np.cov(rows.T, bias=True) * 90)


def plain(vectors: dict[int, list[int]], components=4) -> dict:
    fit = np.array(sorted({tuple(v) for v in vectors.values()}))
    n, sums = len(fit), fit.sum(axis=0)
    centred = (n * fit - sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    return {
        i: (n, sum(int(d) ** 2 for d in n * np.array(x) - sums), np.abs((n * np.array(x) - sums) / n @ axes / np.sqrt(values)),
            values / np.trace(centred.T @ centred / n))
        for i, x in vectors.items()
    }


def check(rows, vectors):
    want, seen = plain(vectors), {}
    signs: dict[int, set] = {}
    for r in rows:
        n, deviation, coordinate, explained = want[r[0]]
        k = r["component"] - 1
        assert (r["n"], int(r["deviation"])) == (n, deviation) and r["identity_error"] < 1e-9
        assert abs(abs(r["whitened"]) - coordinate[k]) < 1e-7 and abs(r["explained"] / explained[k] - 1) < 1e-9
        seen.setdefault(r[0], set()).add(r["component"])
    assert set(seen) == set(vectors) and len({frozenset(c) for c in seen.values()}) == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_embeddings(spark, data_root, folder):
    table = spark.read.parquet(str(data_root / folder / "embeddings.parquet")).collect()
    kept = [r for r in table if r["embedding"] is not None and all(c is not None and np.isfinite(c) for c in r["embedding"])]
    if len({r["vec_id"] for r in kept}) < len(kept):
        assert whitened_embeddings(spark, str(data_root / folder)).count() == 4 * len(kept)
        return
    vectors = {r["vec_id"]: [int(np.floor(256 * c)) for c in r["embedding"]] for r in kept}
    check(whitened_embeddings(spark, str(data_root / folder)).collect(), vectors)


def test_copies_large_entries_and_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(embedding_whitening, "TOGETHER", 2)
    rng = np.random.default_rng(7)
    vectors = {i: [int(c) for c in rng.normal(size=5) * [1 << 31, 1 << 30, 1 << 29, 1 << 28, 1]] for i in range(60)}
    vectors |= {100 + i: vectors[3] for i in range(30)}
    rows = spark.createDataFrame([(i, v, "x") for i, v in vectors.items()], "id long, vector array<long>, component string")
    check(whitened(rows.repartition(7)).collect(), vectors)


def test_little_or_no_variance(spark):
    schema = "id long, vector array<long>"
    assert whitened(spark.createDataFrame([], schema)).collect() == []
    assert whitened(spark.createDataFrame([(1, [1, 2]), (2, [1, 2])], schema)).collect() == []
    assert whitened(spark.createDataFrame([(1, []), (None, [])], schema)).collect() == []
    rows = whitened(spark.createDataFrame([(1, [1, 2]), (2, [3]), (None, [3, 0])], schema)).collect()
    assert sorted((str(r["id"]), r["component"], r["n"], int(r["deviation"]), round(abs(r["whitened"]), 9)) for r in rows) == [
        ("1", 1, 2, 8, 1.0), ("2", 1, 2, 8, 1.0), ("None", 1, 2, 8, 1.0)]
