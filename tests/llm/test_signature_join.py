"""Near-duplicate groups against a comparison of all pairs, and the guarantee of the signature index."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest

from pacelake.llm import set_links, signature_join
from pacelake.llm.signature_join import THRESHOLD, VALUES, chunk_keys, marks, marks_near, near_duplicates
from tests.llm.conftest import prose

WORD = re.compile("[^\x20\x09-\x0d]+")


def shingles(text, width=3) -> frozenset:
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    runs = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)] or ([tuple(words)] if words else [])
    return frozenset(runs)


def plain_groups(texts: dict[int, str]) -> dict[int, tuple[int, int]]:
    sets, group = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for a, b in itertools.combinations(sorted(texts), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if c == high else c for i, c in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def test_signatures_within_the_threshold_always_share_a_key():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 1 << 16, (3000, VALUES), np.uint16)
    b = a.copy()
    for row in b:
        at = rng.choice(VALUES, rng.integers(0, THRESHOLD + 1), replace=False)
        row[at] += rng.integers(1, 1 << 16, at.size).astype(np.uint16)
    assert (chunk_keys(a) == chunk_keys(b)).any(axis=1).all()
    assert marks_near(marks(a), marks(b)).all()
    assert not (chunk_keys(a) == chunk_keys(a[::-1]))[: 1500].any()


@pytest.fixture(scope="module")
def edited():
    """Made-up groups of edited copies, from three words to hundreds, many of them near the limit."""
    rng, texts = random.Random(3), {}
    for g in range(40):
        base = prose(500 + g, 3 + g * 9).split()
        for e in range(14):
            words = list(base)
            for _ in range(rng.randint(0, 1 + len(words) // 40)):
                words[rng.randrange(len(words))] = f"new{rng.random()}"
            texts[5000 + 20 * g + e] = " ".join(words)
    return texts


@pytest.mark.parametrize("block, long_list", [(2048, 50_000), (5, 50_000), (2048, 64)])
def test_groups_equal_those_of_all_pairs(spark, odd_docs, no_docs, edited, monkeypatch, block, long_list):
    monkeypatch.setattr(set_links, "BLOCK", block)
    monkeypatch.setattr(signature_join, "LONG_LIST", long_list)
    monkeypatch.setattr(signature_join, "SAMPLED", 64 if long_list > 64 else 8)
    texts = {r["doc_id"]: r["text"] for r in odd_docs.collect()} | edited
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in texts.items()], "doc_id long, text string, cluster int, `component_id` string")
    rows = near_duplicates(docs).collect()
    assert {r["id"]: (r["n_shingles"], r["component_id"]) for r in rows} == plain_groups(texts)
    assert all(r["kept"] == (r["id"] == r["component_id"]) for r in rows)
    assert near_duplicates(no_docs).collect() == []


def test_repeated_and_null_ids(spark):
    a, b = prose(1, 50), prose(2, 50)
    rows = [(1, a), (2, a), (2, b), (3, b), (3, b), (None, a), (None, None)]
    got = {(r["id"], r["component_id"], r["kept"]) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(1, 1, True), (2, 1, False), (3, 1, False), (None, None, True)}


def test_given_documents(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))
    got = {r["id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(docs).collect()}
    assert got == plain_groups({r["doc_id"]: r["text"] for r in docs.collect()})
