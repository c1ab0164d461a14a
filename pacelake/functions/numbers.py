"""Number parsing and exact rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for any 64-bit whole number and ten decimal places.
_PARSE_DECIMAL = "decimal(38,10)"

# A decimal number, with or without an exponent.  Spark's own cast also takes forms such as 1.5d.
NUMBER_SHAPE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def whole_number(text: Column) -> Column:
    """A whole number from text such as 1234, "1234" or 1234.0; null for fractions, overflow or non-numbers."""
    dec = F.trim(text).try_cast(_PARSE_DECIMAL)
    # Parsing rounds to ten places, so a fraction beyond them is looked for in the text itself.
    fraction = F.trim(text).rlike(r"^[^eE]*\.[0-9]{10,}[1-9]")
    return F.when((dec == F.floor(dec)) & ~fraction, dec.try_cast("bigint"))


def real_number(text: Column) -> Column:
    """A double from decimal number text; null when it is not a number."""
    number = F.trim(text)
    return F.when(number.rlike(NUMBER_SHAPE), number.try_cast("double"))


def half_away_mean(total: Column, count: Column, scale: int = 3) -> Column:
    """Exact mean ``total / count`` rounded half away from zero to ``scale`` places, as a double.

    ``total`` must be an exact sum with at most ``scale`` decimal places (an integral or decimal
    sum).  The rounding is an integer division, so no intermediate rounding can move a value
    across a half-way point however many rows were averaged; null when count is 0.
    """
    factor = 10**scale
    t = (total.cast("decimal(38,6)") * F.lit(factor)).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    # (2*|t| + n) div (2*n) is |t|/n rounded half up; the sign is restored afterwards.
    mag = F.call_function("div", F.abs(t) * 2 + n, n * 2)
    signed = F.when(t < 0, -mag).otherwise(mag)
    return F.when(count > 0, (signed.cast("decimal(38,0)") / F.lit(factor)).cast("double"))
