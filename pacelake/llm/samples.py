"""Bounded samples for fitting models: about a set number of rows, the same ones in every run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_UNIT = 1 << 20


def fold(id_col: str, folds: int):
    """The row's fold: the CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def bounded_sample(rows: DataFrame, id_col: str, size: int) -> DataFrame:
    """All rows if there are at most ``size``, else about that many, chosen by a hash of the id."""
    n = rows.count()
    if n <= size:
        return rows
    return rows.where(F.pmod(F.xxhash64(id_col), F.lit(_UNIT)) < size * _UNIT // n)


def bounded_sample_of_each(rows: DataFrame, id_col: str, group_col: str, size: int) -> DataFrame:
    """The same for every value of a column that has few values: all its rows, or about ``size`` of them."""
    counts = {str(value): n for value, n in rows.groupBy(F.col(group_col).cast("string")).count().collect()}
    large = [F.lit(x) for value, n in counts.items() if n > size for x in (value, size / n)]
    if not large:
        return rows
    share = F.coalesce(F.element_at(F.create_map(*large), F.col(group_col).cast("string")), F.lit(1.0))
    return rows.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 40)) < share * (1 << 40))
