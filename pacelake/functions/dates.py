"""The month/day/year date rule used by every job.

A valid text has a month and a day of one or two digits each (a leading zero is optional), a
four-digit year, names a day that exists, and has no other characters, spaces included.  The
anchored pattern rejects extra characters and short years; the strict parser rejects days such
as 2/30/2016.  Both run as built-in expressions inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a month/day/year text: 1-2 digit month, 1-2 digit day, 4-digit year, nothing else.
MDY_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
MDY_PATTERN = "M/d/yyyy"

# Output patterns: the watermark as zero-padded text, ISO dates for loads, and run stamps.
PADDED_MDY = "MM/dd/yyyy"
ISO_DATE = "yyyy-MM-dd"
RUN_STAMP = "yyyyMMdd_HHmmss"


def parse_mdy(text: Column) -> Column:
    """The date a valid month/day/year text denotes, else null (never an error)."""
    return F.when(text.rlike(MDY_SHAPE), F.try_to_date(text, MDY_PATTERN))


def is_valid_mdy(text: Column) -> Column:
    """True when the text is a valid month/day/year date; null text gives false."""
    return F.coalesce(parse_mdy(text).isNotNull(), F.lit(False))


def format_date(col: Column, pattern: str) -> Column:
    """Render a date or timestamp with one of the patterns above."""
    return F.date_format(col, pattern)
