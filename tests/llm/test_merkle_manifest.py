"""The manifest against a plain-Python hash tree."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from pacelake.llm.merkle_manifest import manifest
from tests.compare import diff_multisets

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[f] for f in FIELDS)))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and each node's siblings (before, after) from its own level up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            run = nodes[i // 16 * 16 : i // 16 * 16 + 16]
            path.append(("".join(run[: i % 16]), "".join(run[i % 16 + 1 :])))
        nodes = [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
        at = [i // 16 for i in at]
    return nodes[0], paths


def plain(rows, found) -> list[tuple]:
    groups = {}
    for r in rows:
        groups.setdefault(r["source"], []).append((r["doc_id"] is not None, r["doc_id"] or 0, leaf(r), leaf(found(r))))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    subtrees = {s: tree([m[2] for m in sorted(groups[s])]) for s in names}
    root, tops = tree([subtrees[s][0] for s in names])
    out = []
    for s, top in zip(names, tops):
        for (known, i, own, changed), path in zip(sorted(groups[s]), subtrees[s][1]):
            folded = changed
            for before, after in path + top:
                folded = digest(before, folded, after)
            proof = digest(*(before + after for before, after in path + top))
            out.append((i if known else None, own, subtrees[s][0], root, proof, folded, folded == root))
    return out


def check(spark, rows, schema="doc_id long, source string, lang string, n_chars long, text string, digest int, tree string"):
    docs = spark.createDataFrame(rows, schema)
    changed = F.when(F.col("doc_id") % 3 == 0, F.upper("text")).otherwise(F.col("text"))
    got = [tuple(r) for r in manifest(docs, found={"text": changed}).collect()]
    upper = lambda r: {**r.asDict(), "text": r["text"].upper() if r["text"] and r["doc_id"] is not None and r["doc_id"] % 3 == 0 else r["text"]}
    want = plain(docs.collect(), upper)
    assert not diff_multisets(got, want), diff_multisets(got, want)
    return got


def test_groups_of_all_shapes_match_a_plain_tree(spark):
    sizes = {None: 1, "": 2, "a": 16, "b": 17, "é": 256, "Z": 257, "hot": 4099, "-": 33}
    rows, i = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            i += 7
            rows.append((i * 7919 % 100_003, source, "en" if i % 5 else None, i, f"Ünï text {i}" if i % 11 else None, 0, "x"))
    got = check(spark, rows)
    assert {r[6] for r in got} == {True, False}


def test_many_groups_form_a_tree_of_their_own(spark):
    check(spark, [(i, f"s{i % 300}", None, None, "t", 0, None) for i in range(700)])


def test_repeated_and_missing_ids_have_a_defined_place(spark):
    check(spark, [(i, "s", "en", n, "x", 0, None) for i, n in [(None, 1), (None, 1), (5, 2), (5, 1), (5, 2), (None, None)]])


def test_one_document_is_its_own_root_and_none_give_nothing(spark, no_docs):
    [row] = check(spark, [(1, "s", "en", 1, "x", 0, None)])
    assert row[1] == row[2] == row[3] and row[4] == hashlib.sha256(b"").hexdigest()
    assert manifest(no_docs, fields=("doc_id", "text")).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_the_given_documents_match_a_plain_tree(spark, data_root, folder):
    docs = spark.read.parquet(str(data_root / folder / "documents.parquet"))
    got = [tuple(r) for r in manifest(docs).collect()]
    assert not diff_multisets(got, plain(docs.collect(), lambda r: r)) and all(r[6] for r in got)
