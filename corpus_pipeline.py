"""Corpus preparation from raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and returns a DataFrame, which is
written as Parquet and read again as the next stage's input.  All stages but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacelake.llm.contained_items import contained_items
from pacelake.llm.curve_packing import pack_along_curve
from pacelake.llm.language_centroids import identify_languages, learn_languages
from pacelake.llm.line_quality import GOOD_FROM, learn_quality, score_quality
from pacelake.llm.shingle_join import similar_groups
from pacelake.llm.token_ids import tokenizer_file
from pacelake.workspace import run_folder


USED = ("doc_id", "text", "lang")


def _apart(docs: DataFrame) -> DataFrame:
    """The columns that stages use, and all others in one named ``others``, where no name can clash."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in USED]
    return docs.select(*[c for c in USED if c in docs.columns], F.struct(F.lit(True), *others).alias("others"))


def _together(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of :func:`_apart` with the columns of the documents again."""
    return found.select(*[F.col(c) if c in USED else F.col("others")[c].alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters, or too far from every language learned from the labelled ones."""
    rows = _apart(docs)
    return _together(identify_languages(rows, learn_languages(rows)).where(~F.col("lang_rejected")), docs)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose lines look like those of documents labelled as bad."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    rows = _apart(docs)
    return _together(score_quality(rows, learn_quality(rows, labels)).where(F.col("quality_score") >= GOOD_FROM), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents linked by sharing 80 % of their five-word shingles, keep the one with the smallest id.

    Rows repeated with the same id and text count once.  Documents without an id are told apart by their text, and
    come after all others.
    """
    by_text = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    # The grouping reads its documents several times, so repeated rows are dropped once and the rest is written.
    folder = run_folder(spark, "distinct-rows")
    _apart(docs).dropDuplicates(["doc_id", "text"]).withColumn("_id", F.coalesce("doc_id", by_text)).write.parquet(folder)
    rows = spark.read.parquet(folder)
    groups = similar_groups(rows.select(F.col("_id").alias("doc_id"), "text"), width=5, percent=80)
    copies = groups.where(F.col("id") != F.col("component_id")).select(F.col("id").alias("_id"))
    return _together(rows.join(copies, "_id", "left_anti"), docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = _apart(docs).withColumn("leaks", F.size(contained_items(items, F.col("text"))))
    return _together(found.where(F.col("leaks") == 0), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 2048 token ids, similar documents together."""
    return pack_along_curve(docs, tokenizer_file("word_bpe_49k.json"), end_id=1).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near copies", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed pieces with their token ids."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
