"""JSON export documents: decoding, validation and one typed row per record.

An export is one JSON array of flat objects, one object per person-day.  Each document is one row
(its path and bytes), so documents are parsed in parallel, one task per group of files, with
Spark's JSON functions.  A document is accepted or rejected whole:

* strict decoding rejects bytes that are not valid UTF-8; lossy decoding drops every byte that is
  not part of a well-formed UTF-8 sequence and changes nothing else;
* the text must be one JSON array whose elements are all objects;
* loads also reject a document in which a present, non-null ``ActivityDate`` is not a valid
  month/day/year text.

Values come from the keys with the same names (case-sensitive).  Every field is read as text
first, so a number written in quotes counts as that number; other keys are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacelake.functions.dates import is_valid_mdy
from pacelake.functions.numbers import real_number, whole_number
from pacelake.schemas import RECORD_FIELDS

# Every export field is read as text, then typed by the rules below.
_TEXT_FIELDS = [name for name, _ in RECORD_FIELDS] + ["Note"]
ELEMENT_SCHEMA = "struct<" + ",".join(f"`{n}`:string" for n in _TEXT_FIELDS) + ">"

WHOLE_FIELDS = {"Id", "TotalSteps", "VeryActiveMinutes", "FairlyActiveMinutes", "LightlyActiveMinutes",
                "SedentaryMinutes", "Calories"}
REAL_FIELDS = {"TotalDistance", "TrackerDistance", "LoggedActivitiesDistance"}

# Columns of a typed export record, in output order.
RECORD_COLUMNS = ["path"] + _TEXT_FIELDS


REPLACEMENT_CHAR = "\ufffd"
_ESCAPE = "\u0001"


def _without_invalid_bytes(text: Column) -> Column:
    """The text without the bytes that are not part of a well-formed UTF-8 sequence.

    Spark turns each invalid sequence into U+FFFD.  Characters U+FFFD that the text has itself are
    written as an escape sequence before and restored after those marks are removed.
    """
    steps = [(_ESCAPE, _ESCAPE + "a"), (REPLACEMENT_CHAR, _ESCAPE + "b"), None, (REPLACEMENT_CHAR, ""),
             (_ESCAPE + "b", REPLACEMENT_CHAR), (_ESCAPE + "a", _ESCAPE)]
    for step in steps:
        text = F.make_valid_utf8(text) if step is None else F.replace(text, F.lit(step[0]), F.lit(step[1]))
    return text


def decode_documents(files: DataFrame, lossy: bool) -> DataFrame:
    """Add ``invalid_bytes`` and ``text`` to a (path, content, ...) frame.

    Valid UTF-8, the common case, is decoded by a plain cast.  Strict decoding gives other documents
    a null text; lossy decoding drops their invalid bytes.
    """
    raw = F.col("content").cast("string")
    tagged = files.withColumn("invalid_bytes", ~F.is_valid_utf8(raw))
    text = F.when(~F.col("invalid_bytes"), raw)
    return tagged.withColumn("text", text.otherwise(_without_invalid_bytes(raw)) if lossy else text)


def _has_bad_date(elements: Column) -> Column:
    return F.exists(elements, lambda x: x["ActivityDate"].isNotNull() & ~is_valid_mdy(x["ActivityDate"]))


# Only what the JSON standard allows: no single quotes, and no NaN or Infinity as numbers.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_elements(decoded: DataFrame, element_type: str) -> DataFrame:
    """Add ``elements``: the text's objects as the given type, null unless it is exactly one JSON array of objects.

    The text is parsed inside an outer array that ends in the text's own checksum, since Spark ignores
    what follows a root value.  Text that closes the outer array early cannot give its own checksum first.
    """
    text = F.col("text")
    checksum = F.md5(text.cast("binary"))
    outer = F.from_json(
        F.concat(F.lit("["), text, F.lit(',[{"Note":"'), checksum, F.lit('"}]]')),
        f"array<array<{element_type}>>",
        JSON_OPTIONS,
    )
    parsed = decoded.withColumn("_outer", outer)
    elements, end = F.get("_outer", F.lit(0)), F.get("_outer", F.lit(1))
    readable = (
        text.isNotNull()
        & (F.size("_outer") == 2)
        & (F.size(end) == 1)
        & F.get(end, F.lit(0))["Note"].eqNullSafe(checksum)
        & elements.isNotNull()
        & ~F.exists(elements, lambda x: x.isNull())
    )
    return parsed.withColumn("elements", F.when(readable, elements)).drop("_outer")


def parse_documents(decoded: DataFrame) -> DataFrame:
    """Add ``elements`` (null unless the text is exactly one JSON array of objects) and ``status``.

    ``status`` is ``unreadable``, ``bad_date`` (some present, non-null ActivityDate is not a
    valid month/day/year text) or ``ok``; ``records`` counts the elements and ``dated`` those
    with a valid date, both null when unreadable.
    """
    el = F.col("elements")
    return with_elements(decoded, ELEMENT_SCHEMA).select(
        "*",
        F.when(el.isNull(), F.lit("unreadable"))
        .when(_has_bad_date(el), F.lit("bad_date"))
        .otherwise(F.lit("ok"))
        .alias("status"),
        F.size(el).cast("bigint").alias("records"),
        F.size(F.filter(el, lambda x: is_valid_mdy(x["ActivityDate"]))).cast("bigint").alias("dated"),
    )


def document_report(files: DataFrame) -> DataFrame:
    """One row per document: path, invalid_bytes, status, records, dated (lossy decoding)."""
    docs = parse_documents(decode_documents(files, lossy=True))
    return docs.select("path", "invalid_bytes", "status", "records", "dated")


def typed_records(docs: DataFrame) -> DataFrame:
    """One typed row per element of the given documents, with the document's path."""
    rows = docs.select("path", F.inline("elements"))
    typed = []
    for name in _TEXT_FIELDS:
        if name in WHOLE_FIELDS:
            typed.append(whole_number(F.col(name)).alias(name))
        elif name in REAL_FIELDS:
            typed.append(real_number(F.col(name)).alias(name))
        else:
            typed.append(F.col(name))
    return rows.select("path", *typed)


def scanned_documents(files: DataFrame, lossy: bool = False) -> DataFrame:
    """One row per document: path, elements and the reason it is rejected (null when accepted)."""
    docs = parse_documents(decode_documents(files, lossy=lossy))
    reason = F.when(F.col("text").isNull(), F.lit("invalid_utf8")).when(
        F.col("status") == "unreadable", F.lit("unreadable")
    )
    return docs.select("path", "elements", reason.alias("reason"))


def split_documents(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, rejected) of :func:`scanned_documents` rows."""
    accepted = docs.where(F.col("reason").isNull())
    rejected = docs.where(F.col("reason").isNotNull()).select("path", "reason")
    return typed_records(accepted), rejected


def scan_json_array(files: DataFrame, lossy: bool = False) -> tuple[DataFrame, DataFrame]:
    """(records, rejected) of JSON array documents; a document is rejected whole.

    Strict decoding (the default) rejects documents whose bytes are not valid UTF-8; lossy
    decoding drops the invalid bytes first.  ``rejected`` has (path, reason).
    """
    return split_documents(scanned_documents(files, lossy=lossy))


def accepted_export_records(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, rejected) as loads accept them: lossy decoding, readable, and no bad date.

    Records of accepted documents keep every field; ``rejected`` has (path, reason).
    """
    docs = parse_documents(decode_documents(files, lossy=True))
    accepted = docs.where(F.col("status") == "ok")
    rejected = docs.where(F.col("status") != "ok").select("path", F.col("status").alias("reason"))
    return typed_records(accepted), rejected
