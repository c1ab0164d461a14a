"""Changes from the previous row of each series, balanced under skew.

A series is the rows sharing the key columns, ordered by the order columns.  The textbook plan,
``lag(...).over(Window.partitionBy(key).orderBy(...))``, sends every row of a key to one task.
That is fine for keys no larger than an average partition.  A key holding a large share of all
rows (a shared demo account sending many records a day, say) would put that share in one task.
So the operator splits the work:

1. The input is tagged with the partition each row was read from and written once, narrow, to a
   table in the session's shared checkpoint folder.  The branches below read it without
   re-reading or re-parsing the source, and it survives a lost executor.
2. Rows are counted per key (partial aggregation).  Hot keys are those with more rows than an
   average partition (total rows / partitions); there are at most as many hot keys as
   partitions, so the hot-key table has a proven bound and is broadcast.
3. Cold keys take the textbook window: one shuffle, each task bounded by an average partition.
4. Hot keys take a range-partitioned plan.  Rows are range-partitioned on the full sort key
   (key, order columns, input-partition tag), so even a large group of identical rows is spread
   over many partitions.  Each (key, partition) run takes previous values from a window.  The
   runs are staged once.  Only the first run of a partition can continue a key from an earlier
   partition, so one row per partition (its first key and last row) stitches the runs.  That
   table is bounded by the partition count and broadcast.

The order columns must include every value column whose change is computed.  Rows tied on the
whole sort key are then identical in their values, so the change of a copy is 0 whichever copy
comes first, and the result does not depend on input order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacelake.workspace import run_folder

_SRC = "_input_part"
_PART = "_range_part"
_HEAD = "_run_head"


def _materialize(df: DataFrame, name: str) -> DataFrame:
    """Write rows once to a table in the shared checkpoint folder and read them back."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _prev(c: str) -> str:
    return f"_prev_{c}"


def _last(c: str) -> str:
    return f"_last_{c}"


def series_changes(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    suffix: str = "Diff",
    partitions: int | None = None,
    where: Column | None = None,
    stage_input: bool = True,
) -> DataFrame:
    """Add ``<value><suffix>``: the value minus the previous row's value in its series.

    The change is 0 for a series' first row, and when either value is null.  Key columns must
    not be null (coalesce them first).  Order columns sort ascending with nulls first;
    ``values`` must be among ``order``.  One output row per input row, copies included;
    calendar gaps play no part.  Output columns are ``keys + order + changes``.

    ``where`` keeps only the rows it holds for.  It is applied after the input-partition tag,
    which Catalyst does not push filters through.  An expensive column (a parsed date, say) is
    then computed once per row, not once in a pushed-down filter and again in the projection.

    ``stage_input=False`` skips the narrow copy of the input, for inputs that are already a
    staged table and cheap to read twice.
    """
    keys, order, values = list(keys), list(order), list(values)
    missing = [v for v in values if v not in order]
    if missing:
        raise ValueError(f"value columns must also order the series: {missing}")
    cols = keys + order
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    types = {v: df.schema[v].dataType for v in values}

    # 1. One narrow, tagged copy of the input.
    tagged = df.select(*cols, F.spark_partition_id().alias(_SRC))
    if where is not None:
        tagged = tagged.where(where)
    staged = _materialize(tagged, "series-input") if stage_input else tagged

    # 2. Hot keys: more rows than an average partition.  At most n_parts keys can qualify, so
    # the list reaching the driver is bounded by the partition count, never by the data.
    limit = staged.count() / n_parts
    counts = staged.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    hot_keys = counts.where(F.col("_rows") > F.lit(limit)).select(*keys).collect()
    if not hot_keys:
        return _within_keys(staged, keys, order, values, types, suffix)
    hot = df.sparkSession.createDataFrame(hot_keys, staged.select(*keys).schema)
    cold_rows = staged.join(F.broadcast(hot), on=keys, how="left_anti")
    hot_rows = staged.join(F.broadcast(hot), on=keys, how="left_semi")
    return _within_keys(cold_rows, keys, order, values, types, suffix).unionByName(
        _across_partitions(hot_rows, keys, order, values, types, suffix, n_parts)
    )


def _changes(values, types, suffix, prev_value):
    return [
        F.coalesce(F.col(v) - prev_value(v), F.lit(0).cast(types[v])).alias(v + suffix) for v in values
    ]


def _within_keys(rows: DataFrame, keys, order, values, types, suffix) -> DataFrame:
    """3. The textbook window, for keys no larger than an average partition."""
    series = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order], _SRC)
    return rows.select(*keys, *order, *_changes(values, types, suffix, lambda v: F.lag(v).over(series)))


def _across_partitions(rows: DataFrame, keys, order, values, types, suffix, n_parts: int) -> DataFrame:
    """4. Range-partitioned runs stitched across partition boundaries, for hot keys."""
    cols = keys + order
    sort_key = [F.col(c).asc_nulls_first() for c in cols] + [F.col(_SRC)]
    ranged = rows.repartitionByRange(n_parts, *sort_key).withColumn(_PART, F.spark_partition_id())

    run = Window.partitionBy(*keys, _PART).orderBy(*[F.col(c).asc_nulls_first() for c in order], _SRC)
    local = ranged.select(
        *cols,
        _PART,
        *[F.lag(v).over(run).alias(_prev(v)) for v in values],
        F.lag(F.lit(1)).over(run).isNull().alias(_HEAD),
    )
    # Both branches below read the runs, which are written once.
    local = _materialize(local, "series-runs")

    # The first run of a partition continues a key when the last row before the partition (the
    # last row of the nearest non-empty earlier partition) has the same key.
    bounds = local.groupBy(_PART).agg(
        F.min(F.struct(*[F.col(k) for k in keys])).alias("_first"),
        F.max(F.struct(*[F.col(c) for c in cols])).alias("_last_row"),
    )
    in_order = Window.orderBy(_PART)  # one row per partition
    linked = bounds.select(_PART, "_first", F.lag("_last_row").over(in_order).alias("_before"))
    same_key = F.lit(True)
    for k in keys:
        same_key = same_key & (F.col("_before")[k] == F.col("_first")[k])
    carry = linked.where(F.col("_before").isNotNull() & same_key).select(
        *[F.col("_first")[k].alias(k) for k in keys],
        _PART,
        *[F.col("_before")[v].alias(_last(v)) for v in values],
    )
    stitched = local.join(F.broadcast(carry), on=[*keys, _PART], how="left")

    def prev(v: str) -> Column:
        return F.when(F.col(_HEAD), F.col(_last(v))).otherwise(F.col(_prev(v)))

    return stitched.select(*cols, *_changes(values, types, suffix, prev))
