"""Rows that the tests of corpus operators share.  All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, id string, component string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    pool = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "ter") for b in ("n", "r", "st") for c in ("a", "en", "o", "is")]
    return " ".join(rng.choice(pool) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with nulls, empty and very long texts, copies, near copies, and columns with clashing names."""
    base = prose(1, 120)
    texts = [None, "", "   \n\t ", "a", "one two three", "one two three", base, base, base + " Extra.", prose(2, 30_000)]
    texts += ["x" * 20_000, "Line one.\nLine two.\n\nLine  four. ", "ÉTÉ été naïve", base.upper(), "\x1c . \x85 <|endoftext|>"]
    texts += [prose(i, 40 + i) for i in range(10, 22)]
    rows = [(i, t, None if i % 4 == 0 else "en", "s", "other", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
