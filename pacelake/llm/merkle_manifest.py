"""A manifest of hashes that proves that each document belongs to a dataset unchanged.

Documents are the leaves of a hash tree for each group (a source, say), in the order of their ids; the
groups' roots, in the order of the groups, are the leaves of a last tree.  A parent is the hash of up to
16 children, whose digests are concatenated as hex text.

A tree is built in aligned blocks of 256 nodes.  A block keeps each of its levels as one string of
digests.  Fixed-width substrings of a level hash to its parents, and the substrings on both sides of a
node are its siblings, so all hashing is done by SQL functions.  The roots of the blocks are the nodes
of the next round, which is 256 times smaller.  No group and no round is ever in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pacelake.workspace import run_folder

FANOUT = 16
BLOCK = FANOUT**2
_DIGEST = 64
_RUN = FANOUT * _DIGEST

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_hash(fields: Sequence[Column]) -> Column:
    """The hash of a row's fields: ``-`` for null, else the length in bytes, a colon and the value as text."""
    texts = [f.cast("string") for f in fields]
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*written), 256)


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _numbered(rows: DataFrame, order: Sequence[str], path: str) -> DataFrame:
    """Add ``at``: each row's place in its ``tree``, from 0, by the order columns.

    Rows are range-partitioned, so a large tree spans many tasks.  Its place in the partition and the
    rows of its tree in earlier ones, one count for each tree and partition, give a row's number.
    """
    by = ["tree", *order]
    placed = _written(
        rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_row", F.monotonically_increasing_id()), path
    )
    placed = placed.withColumn("_part", F.shiftright("_row", 33))
    runs = placed.groupBy("tree", "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = F.sum("_rows").over(Window.partitionBy("tree").orderBy("_part")) - F.col("_rows")
    runs = runs.select("tree", "_part", (F.col("_first") - earlier).alias("_zero"))
    return placed.join(runs, ["tree", "_part"]).withColumn("at", F.col("_row") - F.col("_zero")).drop("_row", "_part", "_zero")


def _parents(level: Column) -> Column:
    """The next level of a level's string of digests."""
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / _RUN).cast("int"))
    return F.array_join(F.transform(runs, lambda r: F.sha2(F.substring(level, r * _RUN + 1, F.lit(_RUN)), 256)), "")


def _blocks(nodes: DataFrame, path: str) -> DataFrame:
    """(tree, block, members, levels, digest) of each aligned block of the nodes (tree, at, digest, ...).

    ``levels`` holds the levels below the block's root.  A block that is its whole tree ends as soon as
    one node is left; all others have the same height.
    """
    others = [c for c in nodes.columns if c not in ("tree", "at")]
    member = F.struct("at", *others)
    grouped = nodes.groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block")).agg(F.sort_array(F.collect_list(member)).alias("members"))
    size = F.when(F.col("block") > 0, BLOCK).otherwise(F.size("members"))
    bottom = grouped.withColumn("_0", F.array_join("members.digest", "")).withColumn("_height", F.when(size == 1, 0).when(size <= FANOUT, 1).otherwise(2))
    upper = bottom.withColumn("_1", F.when(F.col("_height") > 0, _parents(F.col("_0"))))
    top = upper.withColumn("digest", F.when(F.col("_height") == 0, F.col("_0")).when(F.col("_height") == 1, F.col("_1")).otherwise(_parents(F.col("_1"))))
    levels = F.slice(F.array("_0", "_1"), F.lit(1), F.col("_height"))
    return _written(top.select("tree", "block", "members", levels.alias("levels"), "digest"), path)


_SEGMENTS = "array<struct<left:string,right:string>>"


def _siblings(levels: Column, place: Column) -> Column:
    """The digests on both sides of a node in its run, for each level from its own to below the block's root."""

    def beside(level: Column, height: Column) -> Column:
        own = F.when(height == 0, place).otherwise(F.floor(place / FANOUT)).cast("int")
        start = F.floor(own / FANOUT).cast("int") * _RUN
        left = F.substring(level, start + 1, own * _DIGEST - start)
        right = F.substring(level, (own + 1) * _DIGEST + 1, start + _RUN - (own + 1) * _DIGEST)
        return F.struct(left.alias("left"), right.alias("right"))

    return F.transform(levels, beside)


def _members(blocks: DataFrame) -> DataFrame:
    """One row for each member of blocks that have ``above``, with ``path``: all its siblings up to the root."""
    each = blocks.select("*", F.posexplode("members").alias("_place", "member"))
    return each.withColumn("path", F.concat(_siblings(F.col("levels"), F.col("_place")), "above"))


def _grown(nodes: DataFrame, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """All rounds of blocks over the nodes, and (tree, digest) of each tree's root."""
    rounds = [_blocks(nodes, f"{folder}/0")]
    while rounds[-1].where("block > 0").limit(1).count():
        nodes = rounds[-1].select("tree", F.col("block").alias("at"), "digest")
        rounds.append(_blocks(nodes, f"{folder}/{len(rounds)}"))
    return rounds, rounds[-1].select("tree", "digest")


def _with_siblings(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """The first round's members with their siblings; ``above`` has what lies above each tree's root, and more columns."""
    blocks = rounds[-1].join(above, "tree")
    extra = [c for c in above.columns if c not in ("tree", "above")]
    for below in reversed(rounds[:-1]):
        known = _members(blocks).select("tree", F.col("member.at").alias("block"), F.col("path").alias("above"), *extra)
        blocks = below.join(known, ["tree", "block"])
    return _members(blocks)


def manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    id_col: str = "doc_id",
    group_col: str = "source",
    found: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Each document's hashes, and whether a copy of it is proven to be unchanged.

    Returns (id, leaf, subroot, root, proof_sha256, folded_root, verified).  ``leaf`` covers the fields,
    ``subroot`` the document's group and ``root`` the dataset; ``proof_sha256`` is the hash of all its
    siblings' digests, from its own level to the root.  ``found`` gives the fields as they are found in
    the copy that is checked; by default they are the same.  ``folded_root`` is what the copy and the
    siblings hash to, and ``verified`` says whether that is the root.

    A null is a value of its own: documents without a group form the first group, those without an id
    come first in theirs.  Repeated ids are ordered by their hashes, so copies change nothing.  Without
    documents the result is empty.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "manifest")
    original, checked = ([source.get(f, F.col(f"`{f}`")) for f in fields] for source in ({}, found or {}))
    # The key of a group keeps the order of the groups, null first.
    tree = F.coalesce(F.concat(F.lit(":"), F.col(f"`{group_col}`").cast("string")), F.lit("-"))
    columns = [tree.alias("tree"), F.col(f"`{id_col}`").alias("id"), leaf_hash(original).alias("digest")]
    leaves = _written(docs.select(*columns, leaf_hash(checked).alias("found") if found else columns[2].alias("found")), f"{folder}/leaves")
    rounds, subroots = _grown(_numbered(leaves, ["id", "digest"], f"{folder}/numbered"), f"{folder}/groups")

    groups = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    top_rounds, roots = _grown(_numbered(groups, ["group"], f"{folder}/numbered-groups"), f"{folder}/top")
    above_all = roots.select("tree", F.array().cast(_SEGMENTS).alias("above"), F.col("digest").alias("root"))
    above = _with_siblings(top_rounds, above_all).select(
        F.col("member.group").alias("tree"), F.col("path").alias("above"), F.col("member.digest").alias("subroot"), "root"
    )
    proven = _with_siblings(rounds, _written(above, f"{folder}/above"))
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    folded = F.aggregate("path", F.col("member.found"), lambda h, s: F.sha2(F.concat(s["left"], h, s["right"]), 256))
    out = proven.select(
        F.col("member.id").alias("id"), F.col("member.digest").alias("leaf"), "subroot", "root",
        F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root"),
    )
    return out.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, checked against a copy in which a fifth of the texts is in lower case."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    capitals = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    text = F.when(altered, F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    return manifest(docs, found={"text": text}).withColumnRenamed("id", "doc_id")
