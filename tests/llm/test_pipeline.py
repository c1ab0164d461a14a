"""The corpus pipeline over odd rows: every stage keeps the documents' columns, and copies go."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from pacelake.llm.shingle_join import similar_groups
from tests.llm.conftest import prose


def test_stages_keep_columns_and_take_effect(spark, odd_docs, no_docs, data_root):
    sf = str(data_root / "sf0.001")
    for docs in (odd_docs, no_docs):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, sf)
            assert kept.columns == docs.columns, name
            assert kept.count() <= docs.count()
    kept = corpus_pipeline.keep_one_of_each_group(spark, odd_docs, sf)
    assert {6, 7, 8} & {r["doc_id"] for r in kept.collect()} == {6}


def test_run_packs_documents(spark, data_root):
    sf = str(data_root / "sf0.001")
    packed = corpus_pipeline.run(spark, sf)
    assert 0 < packed.select("doc_id").distinct().count() < spark.read.parquet(f"{sf}/documents.parquet").count()


def test_copies_with_repeated_or_missing_ids_are_dropped(spark):
    one, two, three = prose(1, 60), prose(2, 60), prose(3, 60)
    rows = [(1, one), (1, one), (2, one), (None, one), (None, two), (None, two), (None, two + " More."), (5, three)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r["doc_id"], r["text"][:60]) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, one[:60]), (None, two[:60]), (5, three[:60])], key=str)


def test_repeated_rows_are_dropped_once(spark, odd_docs, monkeypatch, capsys):
    """The documents to be grouped are read several times, and no reading moves their texts between tasks."""

    def groups(docs, **options):
        docs.explain()
        return similar_groups(docs, **options)

    monkeypatch.setattr(corpus_pipeline, "similar_groups", groups)
    corpus_pipeline.keep_one_of_each_group(spark, odd_docs, "")
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "Exchange" not in plan


def test_stages_keep_columns_of_any_name(spark, odd_docs, data_root):
    names = ["_id", "others", "quality_score", "lang_rejected", "leaks", "_leaks", "meta.url"]
    docs = odd_docs.select("*", *[F.concat(F.lit(n), "doc_id").alias(n) for n in names])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(data_root / "sf0.001"))
        assert kept.columns == docs.columns, name
        assert all(r[n] == f"{n}{r['doc_id']}" for r in kept.collect() for n in names)
