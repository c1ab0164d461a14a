"""Corpus operators against plain versions, on small rows with odd cases."""

from __future__ import annotations

import array
import importlib.metadata
import itertools
import math
import re
import tracemalloc
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pacelake.llm import (
    context_mixing,
    curve_packing,
    inner_products,
    language_centroids,
    license_scan,
    line_quality,
    link_components,
    shard_packing,
    shingle_join,
    token_archive,
)
from pacelake.llm.contained_items import contained_items
from pacelake.llm.set_links import shingle_sets
from pacelake.llm.token_ids import TextEncoder, tokenizer_file
from tests.llm.conftest import prose

WORD = re.compile("[^\x20\x09-\x0d]+")
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def texts_of(docs) -> dict:
    return {r["doc_id"]: r["text"] for r in docs.collect()}


def token_ids(texts: list, file: str) -> list[list[int]]:
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(tokenizer_file(file))
    return [e.ids for e in t.encode_batch([x or "" for x in texts], add_special_tokens=False)]


@pytest.mark.parametrize("file, spaces", [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_ids_equal_those_of_whole_texts(odd_docs, file, spaces):
    texts = [*texts_of(odd_docs).values(), " a", "a ", "\n\nb", "don't 's", "a\tb  c", "é x", "\n"]
    got = [array.array("I", ids).tolist() for ids in TextEncoder(tokenizer_file(file), spaces).encode(texts)]
    assert got == token_ids(texts, file)


@pytest.mark.parametrize("file, spaces", [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_plain_words_skip_the_slow_path(file, spaces):
    encoder = TextEncoder(tokenizer_file(file), spaces)
    texts = [prose(i, 300) for i in range(20)] + ["Été, naïve!\nNext line"]
    slow, ids_of = [], encoder._ids
    encoder._ids = lambda parts: slow.extend(parts) or ids_of(parts)
    assert [array.array("I", ids).tolist() for ids in encoder.encode(texts)] == token_ids(texts, file)
    assert not [part for part in slow if any(c.isalpha() for c in part)]


@pytest.mark.parametrize("file, spaces", [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_ids_of_odd_characters(file, spaces):
    texts = ["a\x01b c", "\x01", "a \x85b", "\xa0a b", "a\u3000 b", "e\u0301, e.\u0301", "x\".", "it's.", "1. 2", "\x00 a", "a\x1c"]
    got = [array.array("I", ids).tolist() for ids in TextEncoder(tokenizer_file(file), spaces).encode(texts)]
    assert got == token_ids(texts, file)


def test_hilbert_curve_takes_unit_steps():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    path = cells[np.argsort(curve_packing.hilbert_keys(cells, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_packing_holds_every_id_once(odd_docs, no_docs):
    texts = texts_of(odd_docs)
    want = dict(zip(texts, ([*ids, 1] for ids in token_ids(list(texts.values()), "word_bpe_49k.json"))))
    pack = lambda docs: curve_packing.pack_along_curve(docs, tokenizer_file("word_bpe_49k.json"), 1, 64).collect()
    rows = pack(odd_docs)
    for doc, ids in want.items():
        own = sorted((r["start"], array.array("I", bytes(r["ids"])).tolist()) for r in rows if r["id"] == doc)
        assert [i for _, part in own for i in part] == ids
        assert [s for s, _ in own] == [sum(len(p) for _, p in own[:k]) for k in range(len(own))]
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled[r["sequence_id"]]
        filled[r["sequence_id"]] += len(r["ids"]) // 4
    assert all(n <= 64 and n & (n - 1) == 0 for n in filled.values())
    assert pack(no_docs) == []


def test_archive_round_trip(spark, odd_docs, no_docs, tmp_dir):
    token_archive.write_archive(odd_docs, f"{tmp_dir}/a", tokenizer_file("byte_bpe_50k.json"), 2)
    rows = sorted(token_archive.read_archive(spark, f"{tmp_dir}/a").collect(), key=lambda r: r["id"])
    texts, at = texts_of(odd_docs), 0
    for r, ids in zip(rows, token_ids([texts[k] for k in sorted(texts)], "byte_bpe_50k.json"), strict=True):
        assert array.array("I", bytes(r["ids"])).tolist() == [*ids, 2]
        assert (r["start"], r["n_tokens"]) == (at, len(ids) + 1)
        at += len(ids) + 1
    token_archive.write_archive(no_docs, f"{tmp_dir}/b", tokenizer_file("byte_bpe_50k.json"), 2)
    assert token_archive.read_archive(spark, f"{tmp_dir}/b").collect() == []


def test_archive_holds_ids_beyond_any_vocabulary():
    ids = np.array([5, 4_000_000_000, 5, 7], np.uint32)
    assert (token_archive.decode_segment(*token_archive.encode_segment(ids)) == ids).all()


def test_archive_blocks_are_independent_and_checked():
    ids = np.random.default_rng(1).zipf(1.3, 600_000).clip(0, 40_000).astype(np.uint32)
    symbols, counts, blocks = token_archive.encode_segment(ids)
    assert (token_archive.decode_segment(symbols, counts, blocks) == ids).all()
    assert (token_archive.decode_segment(symbols, counts, blocks[1:2]) == ids[1 << 18 : 1 << 19]).all()
    blocks[0]["checksum"] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        token_archive.decode_segment(symbols, counts, blocks)


def test_best_fit_takes_the_tightest_bin():
    assert shard_packing.best_fit_decreasing([6, 5, 4, 3, 2], 10) == ([0, 1, 0, 1, 1], 2)


def test_shards_are_near_equal_and_keep_copies_together(spark, no_docs):
    rows = [(i, prose(i // 2, 20 + i // 2 % 50)) for i in range(600)] + [(1000 + i, "hot copy of a text") for i in range(900)]
    docs = spark.createDataFrame([*rows, (5000, None)], "doc_id long, text string")
    got = shard_packing.pack_shards(docs, 4).toPandas()
    assert len(got) == len(rows) + 1
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 4 and sizes.max() <= 1.01 * sizes.min()
    shard = dict(zip(got["id"], got["shard"]))
    assert all(shard[i] == shard[i + 1] for i in range(0, 600, 2))
    for _, own in got.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))
    text = dict(rows) | {5000: ""}
    assert all(r.text_crc32 == zlib.crc32(text[r.id].encode()) and r.size == len(text[r.id]) + 8 for r in got.itertuples())
    assert shard_packing.pack_shards(no_docs, 4).collect() == []


def test_inner_products_against_brute_force(spark):
    rng = np.random.default_rng(3)
    x = np.floor(rng.standard_normal((400, 6)) * rng.uniform(1, 30, (400, 1))).astype(int)
    x[50:90] = x[50]  # ties
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, vector array<int>")
    got = inner_products.top_inner_products(rows, rows.where("id % 10 = 0"), 7).collect()
    for q in range(0, 400, 10):
        order = [i for i in np.lexsort((np.arange(400), -(x @ x[q]))) if i != q][:7]
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == q)
        assert own == [(n + 1, i, int(x[i] @ x[q])) for n, i in enumerate(order)]
    few = rows.where("id < 3")
    assert len(inner_products.top_inner_products(few, few, 7).collect()) == 6
    assert inner_products.top_inner_products(few.where("false"), few.where("false"), 7).collect() == []


def test_embedding_neighbours_in_steps_of_a_64th(spark, tmp_dir):
    """Large components count exactly; vectors with a null or non-finite component take no part."""
    rng = np.random.default_rng(4)
    x = rng.standard_normal((60, 3))
    x[7] = [4e9, -3.0, 0.1]
    x[8] = [3.5e7, 1 / 64, -2.5]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(60, None), (61, [1.0, None, 2.0]), (62, [float("nan"), 1.0, 1.0]), (80, [float("inf"), 1.0, 1.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{tmp_dir}/embeddings.parquet")
    got = inner_products.embedding_neighbours(spark, tmp_dir).collect()
    whole = [[math.floor(64 * c) for c in v] for v in x.tolist()]
    for q in range(0, 60, 20):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], w)), i) for i, w in enumerate(whole) if i != q)[:20]
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == q)
        assert own == [(n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    assert len(got) == 60


def shingles(text: str | None, width: int) -> set:
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize("percent", [50, 85])
def test_similar_groups_against_all_pairs(spark, odd_docs, no_docs, percent):
    texts = texts_of(odd_docs)
    for g in range(12):  # chains of edited copies, from very small to large
        words = prose(100 + g, 4 + 4 * g).split()
        for e in range(9):
            words[(e * 7) % len(words)] = f"new{e}"
            texts[1000 + 10 * g + e] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    sets = {i: shingles(t, 4) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a, b in itertools.combinations(sorted(texts), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if c == high else c for i, c in group.items()}
    got = {r["id"]: (r["n_shingles"], r["component_id"]) for r in shingle_join.similar_groups(docs, percent=percent).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in texts}
    assert shingle_join.similar_groups(no_docs).collect() == []


def test_repeated_and_null_ids_in_groups(spark):
    a, b = prose(1, 30), prose(2, 30)
    docs = spark.createDataFrame([(7, a), (7, b), (3, b), (9, a), (None, a)], "doc_id long, text string")
    got = {(r["id"], r["component_id"]) for r in shingle_join.similar_groups(docs).collect()}
    assert got == {(7, 3), (3, 3), (9, 3), (None, None)}


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(5, 5), (None, 3)]
    got = link_components.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in got} == {i: 0 for i in range(1, 21)} | {i: 100 for i in range(101, 140)}


def test_contained_items(spark, odd_docs):
    item, short = prose(50, 20), "zzz yyy"
    items = spark.createDataFrame([(1, item), (2, short), (3, None), (4, "..."), (5, prose(51, 9))], "item_id long, text string")
    edited = item.replace(" ", ", ").upper().split()
    edited[0] = "Changed"
    rows = [(1, prose(60, 3000) + " " + " ".join(edited) + " " + prose(61, 3000)), (2, "so ZZZ, yyy."), (3, None), (4, prose(62, 500)), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").union(odd_docs.selectExpr("doc_id + 100", "text"))
    got = {r["doc_id"]: [f["item_id"] for f in r["f"]] for r in docs.select("doc_id", contained_items(items, docs["text"]).alias("f")).collect()}
    assert {k: v for k, v in got.items() if v} == {1: [1], 2: [2]}


def test_languages_and_quality_on_held_out_rows(spark, odd_docs, no_docs, data_root):
    sf = str(data_root / "sf0.01")
    truth = spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "lang")
    got = language_centroids.document_languages(spark, sf).join(truth, "doc_id").where("held_out").toPandas()
    assert (got["lang"] == got["lang_pred"]).mean() > 0.97
    labels = spark.read.parquet(f"{sf}/labels.parquet").select("doc_id", "quality")
    got = line_quality.document_quality(spark, sf).join(labels, "doc_id").where("held_out").toPandas()
    assert (got["quality"] == got["predicted"]).mean() > 0.95
    for docs in (odd_docs, no_docs):
        model = language_centroids.learn_languages(docs)
        rows = language_centroids.identify_languages(docs, model).collect()
        assert len(rows) == docs.count() and all(0 <= r["lang_score"] <= 1 for r in rows)
        assert all(r["lang_pred"] == "und" for r in rows if not (r["text"] or "").strip())
        quality = line_quality.learn_quality(docs, docs.selectExpr("doc_id", "cast(doc_id % 2 as int) quality"))
        assert all(0 <= r["quality_score"] <= 1 for r in line_quality.score_quality(docs, quality).collect())


def test_texts_in_unknown_languages_are_rejected(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet")).select("doc_id", "text", "lang").where("lang is not null")
    for (left_out,) in docs.select("lang").distinct().collect():
        model = language_centroids.learn_languages(docs.where(docs["lang"] != left_out))
        got = language_centroids.identify_languages(docs, model).select("lang", "lang_rejected").toPandas()
        unknown = got["lang"] == left_out
        assert got["lang_rejected"][unknown].mean() > 0.8 and got["lang_rejected"][~unknown].mean() < 0.02


def test_a_rare_language_is_learned(spark, monkeypatch):
    monkeypatch.setattr(language_centroids, "TRAINING_DOCUMENTS", 20)
    rows = [(i, prose(i, 30), "common") for i in range(4000)] + [(i, "zwyx qvu " * 20, "rare") for i in range(4000, 4003)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_centroids.learn_languages(docs)
    got = language_centroids.identify_languages(docs.where("doc_id >= 3990"), model).collect()
    assert all(r["lang_pred"] == r["lang"] for r in got)


def test_line_marginals_against_enumeration():
    rng = np.random.default_rng(2)
    bounds, good, change = np.array([0, 4, 5, 8]), rng.standard_normal(8), rng.standard_normal((2, 2))
    got, pairs = line_quality.chain_marginals(good, bounds, change)
    want, both = np.zeros(8), np.zeros((2, 2))
    for lo, hi in zip(bounds, bounds[1:]):
        paths = list(itertools.product((0, 1), repeat=hi - lo))
        weight = [math.exp(sum(good[lo + i] * s for i, s in enumerate(p)) + sum(change[a, b] for a, b in zip(p, p[1:]))) for p in paths]
        for p, w in zip(paths, weight):
            want[lo:hi] += np.array(p) * w / sum(weight)
            for a, b in zip(p, p[1:]):
                both[a, b] += w / sum(weight)
    assert np.allclose(got, want) and np.allclose(pairs, both)


def test_licenses_come_from_own_text_or_the_nearest_directory(spark, no_docs):
    mit, gpl = "Released under the MIT License.", "This work is licensed under the GNU General Public License, version 3."
    rows = [(1, "a/LICENSE", mit), (2, "a/b/c/x.txt", "prose"), (3, "a/b/LICENSE.md", gpl), (4, "a/y.txt", "Text.\n" + gpl)]
    rows += [(5, "a/z.txt", None), (6, "q/z.txt", "no licence to print money here, said the old man by the sea"), (7, None, mit), (8, "top.txt", "")]
    files = spark.createDataFrame(rows, "id long, path string, text string")
    got = {r["id"]: (r["license"], r["license_path"]) for r in license_scan.file_licenses(files).collect()}
    assert got == {
        1: ("MIT", "a/LICENSE"), 2: ("GPL-3.0-only", "a/b/LICENSE.md"), 3: ("GPL-3.0-only", "a/b/LICENSE.md"),
        4: ("GPL-3.0-only", "a/y.txt"), 5: ("MIT", "a/LICENSE"), 6: (None, None), 7: ("MIT", None), 8: (None, None),
    }
    assert license_scan.file_licenses(no_docs.selectExpr("doc_id id", "source path", "text")).collect() == []


def test_licenses_of_real_files_and_headers(spark):
    # Licence files of installed packages; the last three hold those of bundled parts too.
    want = {"pytest": "MIT", "py4j": "BSD-3-Clause"}
    want |= {"numpy": "BSD-3-Clause", "pandas": "BSD-3-Clause", "pyarrow": "Apache-2.0"}
    rows = []
    for name in want:
        file = next(f for f in importlib.metadata.files(name) if f.name.startswith("LICENSE"))
        rows.append((name, f"{name}/{file.name}", file.locate().read_text("utf-8")))
    # The source files below are made up for the test.
    header = (
        " * Copyright (C) 2001 Someone\n *\n * This program is free software; you can redistribute it and/or modify\n"
        " * it under the terms of the GNU General Public License as published by\n * the Free Software Foundation; either"
        " version {} of the License, or\n * (at your option) any later version.\n *\n * It comes WITHOUT ANY WARRANTY.\n"
    )
    bsd = (Path(license_scan.__file__).parent / "license_texts" / "BSD-2-Clause.txt").read_text()
    for name, text, license_name in [
        ("2.c", f"/*\n{header.format(2)} */\nint main() {{}}\n", "GPL-2.0-or-later"),
        ("3.c", f"/*\n{header.format(3)} */\nint main() {{}}\n", "GPL-3.0-or-later"),
        ("tag.py", "# SPDX-License-Identifier: Apache-2.0\nimport os\n", "Apache-2.0"),
        ("either.c", "/* SPDX-License-Identifier: GPL-2.0-only OR MIT */\n", "GPL-2.0-only OR MIT"),
        ("bsd.py", "".join(f"# {line}\n" for line in bsd.splitlines()) + "import os\n" * 99, "BSD-2-Clause"),
    ]:
        rows.append((name, f"src/{name}", text))
        want[name] = license_name
    for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2.1", "MPL-2.0", "CC0-1.0"):
        file = Path("/usr/share/common-licenses") / name
        if file.exists():
            rows += [(name, f"{name}/COPYING", file.read_text()), (f"in {name}", f"{name}/a/b.txt", "prose")]
            found = name if name[-2:] == ".0" else f"{name}-only" if "." in name else f"{name}.0-only"
            want |= {name: found, f"in {name}": found}
    files = spark.createDataFrame(rows, "id string, path string, text string")
    assert {r["id"]: r["license"] for r in license_scan.file_licenses(files).collect()} == want


def test_model_scores_and_counts(odd_docs, no_docs):
    texts = texts_of(odd_docs)
    words = {i: WORD.findall((t or "").translate(LOWER)) for i, t in texts.items()}
    training = odd_docs["doc_id"] % 3 != 0
    counts = Counter(w for i, own in words.items() if i % 3 for w in own)
    ends = sum(1 for i in words if i % 3)
    tokens = sum(counts.values()) + ends
    for r in context_mixing.score_texts(odd_docs, training).collect():
        own = words[r["id"]]
        assert (r["n_tokens"], r["n_known"]) == (len(own) + 1, 1 + sum(w in counts for w in own))
        want = sum(math.log10(counts[w] + 1) for w in own) + math.log10(ends + 1)
        want -= (len(own) + 1) * math.log10(tokens + len(counts) + 2)
        assert r["train_tokens"] == tokens and math.isclose(r["base_score"], want) and r["score"] < 0
    assert context_mixing.score_texts(no_docs, no_docs["doc_id"] > 0).collect() == []


def test_counts_of_rare_words_are_joined(odd_docs, monkeypatch):
    """With three common words instead of all, texts from an aggregation get the same counts, and all a score."""
    texts = odd_docs.groupBy("doc_id").agg(F.max("text").alias("text"))
    columns = "id", "n_tokens", "n_known", "train_tokens", "base_score"
    want = context_mixing.score_texts(texts, F.col("doc_id") % 3 != 0).select(*columns).orderBy("id").toPandas()
    monkeypatch.setattr(context_mixing, "COMMON_WORDS", 3)
    got = context_mixing.score_texts(texts, F.col("doc_id") % 3 != 0).orderBy("id").toPandas()
    assert len(want) == odd_docs.count() and (want.iloc[:, :4] == got.iloc[:, :4]).all(axis=None)
    assert np.allclose(want["base_score"], got["base_score"]) and (got["score"] < 0).all()


def test_word_probabilities_add_up():
    counts = np.random.default_rng(1).integers(0, 9, (context_mixing.PREDICTORS, 2, context_mixing.SLOTS)).astype(np.float32)
    weights = np.full((context_mixing.GATES, context_mixing.PREDICTORS), 0.3)
    mixer = context_mixing.BitMixer(counts, weights, np.zeros((context_mixing.GATES, context_mixing.STEPS)))
    for slots, bit, _ in context_mixing.bit_slots([b"one", b"two"]):
        mixer.learn(slots, bit, 0.02)
    total = np.zeros(256)
    for slots, bit, _ in context_mixing.bit_slots([bytes([b]) for b in range(256)]):
        total += mixer.predictor().scores(slots, bit)[0::2]  # every word's first byte, without its end
    assert math.isclose((10**total).sum(), 1, rel_tol=1e-4)


def test_weights_are_learned_from_every_text(spark):
    # Long texts and short ones, in several partitions: each choice and each spelled bit counts.
    texts = [prose(i, 50) for i in range(700)] + [prose(1, 9000)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    mixer = context_mixing.BitMixer(
        np.zeros((context_mixing.PREDICTORS, 2, context_mixing.SLOTS), np.float32),
        np.full((context_mixing.GATES, context_mixing.PREDICTORS), 0.25),
        np.zeros((context_mixing.GATES, context_mixing.STEPS)),
    )

    def bits(batch):
        yield from context_mixing.bit_slots([t.encode() for t in batch[0].to_pylist()])

    learned = context_mixing.learn_everywhere(docs, bits, mixer)
    assert learned.seen.sum() == 8 * sum(len(t) + 1 for t in texts)
    assert np.isfinite(learned.weights).all() and np.abs(learned.corrections).max() > 0


def test_learning_needs_little_memory_beside_its_tables():
    shape = context_mixing.PREDICTORS, 2, context_mixing.SLOTS
    start = np.zeros((context_mixing.GATES, context_mixing.PREDICTORS)), np.zeros((context_mixing.GATES, context_mixing.STEPS))
    mixer = context_mixing.BitMixer(np.ones(shape, np.float32), *start)
    slots, bit, _ = next(context_mixing.bit_slots([b"one"]))
    texts = pa.array([prose(1, 1000)] * 4000)
    tracemalloc.start()
    try:
        mixer.learn(slots, bit, 0.02)
        assert tracemalloc.get_traced_memory()[1] < 2 * mixer.counts.nbytes
        tracemalloc.reset_peak()
        before = tracemalloc.get_traced_memory()[0]
        assert sum(back.size for _, _, back, _, _ in context_mixing._distinct_words(texts)) == 4_000_000
        assert tracemalloc.get_traced_memory()[1] - before < 8 * 4_000_000 * 3
    finally:
        tracemalloc.stop()


def test_choices_look_back_within_one_text():
    """Words 0 1 0 1 2 and 0 1, word 2 outside the vocabulary."""
    keys, back, bounds = np.arange(5, 8).astype(np.uint64), np.array([0, 1, 0, 1, 2, 0, 1]), np.array([0, 5, 5, 7])
    repeats, known, *bits = context_mixing.token_choices(keys, back, bounds, np.array([3, 9, context_mixing.CLASSES]))
    assert (repeats[2].tolist(), repeats[1].tolist()) == ([3, 4], [True, False])
    assert (known[2].tolist(), known[1].tolist()) == ([0, 1, 2, 4, 5, 6], [True, True, True, False, True, True])
    classes = sum(bit.astype(int) << k for k, (_, bit, _) in enumerate(reversed(bits)))
    assert classes.tolist() == [3, 9, 3, 3, 9]


def test_model_beats_word_counts_on_held_out_texts(spark, data_root):
    scored = context_mixing.document_scores(spark, str(data_root / "sf0.1")).where("held_out").toPandas()
    assert scored["score"].sum() > scored["base_score"].sum()


def test_hashed_shingles_do_not_cross_texts():
    sets, owner = shingle_join.shingle_sets(pa.array(["a b c d e", "d e f g", None, "A B\tC\nD e"]), 4)
    assert np.bincount(owner, minlength=4).tolist() == [2, 1, 0, 2]
    assert sets[owner == 0].tolist() == sets[owner == 3].tolist()


def test_frequent_shingles_are_counted_in_all_texts(spark):
    # Made-up texts: one phrase in every fourth text, one in three texts, the rest words of their own.
    texts = [f"own{i} " + ("a b c" if i % 4 == 0 else "d e f" if i in (1, 2, 3) else f"x{i} y{i} z{i}") for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(7)
    names = shingle_join._short_names(shingle_sets(pa.array(["a b c"]), 3)[0])
    assert shingle_join.frequent_shingles(docs, 3).tolist() == names.tolist()


def test_recent_choices_stop_at_the_start_of_a_text():
    flags = np.array([1, 1, 0, 1, 1, 1, 0, 1, 1, 0, 1, 1, 1, 0, 1, 1, 1], dtype=bool)
    place = np.concatenate((np.arange(3), np.arange(14)))
    for n in (1, 3, 8, 12):
        expected = [sum(int(flags[i - k]) << (k - 1) for k in range(1, n + 1) if k <= at) for i, at in enumerate(place)]
        assert context_mixing._recent(flags, place, n).tolist() == expected


def test_new_texts_score_as_equal_training_texts(spark, monkeypatch):
    """Words of training texts are spelled from their counts, and those of other texts with the text."""
    # Texts made up for the test: every one has the same rare word, and none is common.
    monkeypatch.setattr(context_mixing, "COMMON_WORDS", 0)
    texts = [(i, "quixotry zephyr" if i % 2 else "quixotry") for i in range(6)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    scored = context_mixing.score_texts(docs, F.col("doc_id") < 4).collect()
    by_id = {r["id"]: r["score"] for r in scored}
    assert by_id[4] == pytest.approx(by_id[0]) and by_id[5] == pytest.approx(by_id[1])
