"""Comma-separated batches: staged records matched by header name, archived results by position.

Each file is one row (path and bytes).  Lines are split into fields inside that row, so every file
keeps its own header and files are parsed in parallel.  Fields are trimmed of surrounding spaces
and an empty field is null.  A field in double quotes may hold commas and doubled quotes, but not
line breaks; in archived results it may hold those too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacelake.functions.numbers import real_number, whole_number
from pacelake.schemas import RECORD_FIELDS, TARGET_SCHEMA

# A comma outside double quotes: one followed by an even number of quote characters.
_FIELD_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*\z)'

STAGED_COLUMNS = [name for name, _ in RECORD_FIELDS]


def split_lines(content: Column) -> Column:
    """The lines of a file."""
    return F.split(content.cast("string"), r"\r?\n")


def split_fields(line: Column) -> Column:
    """The trimmed fields of one CSV line; quotes around a field are removed, empty fields are null."""
    def clean(f: Column) -> Column:
        t = F.trim(f)
        quoted = t.rlike(r'^".*"\z')
        body = F.regexp_replace(F.regexp_extract(t, r'^"(.*)"\z', 1), '""', '"')
        value = F.when(quoted, body).otherwise(t)
        return F.when(t != "", value)

    return F.transform(F.split(line, _FIELD_SEPARATOR), clean)


def headered_rows(files: DataFrame) -> DataFrame:
    """One row per non-blank data line: path, line (1-based after the header), header, fields."""
    lines = split_lines(F.col("content"))
    header = split_fields(F.element_at(lines, 1))
    per_file = files.select("path", header.alias("header"), lines.alias("_lines"))
    exploded = per_file.select("path", "header", F.posexplode("_lines").alias("line", "_text"))
    data = exploded.where((F.col("line") > 0) & (F.trim(F.col("_text")) != ""))
    return data.select("path", "line", "header", split_fields(F.col("_text")).alias("fields"))


def field_by_name(name: str) -> Column:
    """The value under header ``name`` in a row of :func:`headered_rows`; null when absent."""
    pos = F.array_position(F.col("header"), F.lit(name))
    return F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))


def staged_records(files: DataFrame) -> DataFrame:
    """Typed rows of staged CSV batches: path, Id (whole), ActivityDate (trimmed text), metrics as doubles."""
    rows = headered_rows(files)
    out = [F.col("path"), whole_number(field_by_name("Id")).alias("Id"), field_by_name("ActivityDate").alias("ActivityDate")]
    for name in STAGED_COLUMNS[2:]:
        out.append(real_number(field_by_name(name)).alias(name))
    return rows.select(*out)


# ---------------------------------------------------------------------------------------------
# Archived results: eight fields by position, each file accepted or rejected whole.

_INT = r"^[+-]?[0-9]+\z"
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# How Spark writes doubles that are not finite.
_NOT_FINITE = ["NaN", "Infinity", "-Infinity"]
# A run of characters that a separator outside double quotes ends.  Possessive, so each file is read once.
_RECORD = r'(?:[^"\r\n]++|"[^"]*+")++'
_FIELD = r',((?:[^",]++|"[^"]*+")*+)'


def _result_fields(record: Column) -> Column:
    """The fields of one record as written, quotes included."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), F.lit(1))


def _typed_field(raw: Column, kind) -> Column:
    """A field as a column type; null for an empty field and for one that does not fit.

    Text keeps its spaces.  Quotes around a field are removed, so ``""`` is empty text.
    """
    quoted = raw.rlike(r'(?s)^".*"\z')
    text = F.when(quoted, F.replace(raw.substr(F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))).otherwise(raw)
    name = kind.simpleString()
    if name == "string":
        return F.when(raw != "", text)
    trimmed = F.trim(text)
    if name == "date":
        return F.when(trimmed.rlike(_ISO), F.try_to_date(trimmed, "yyyy-MM-dd"))
    if name == "int":
        return F.when(trimmed.rlike(_INT), trimmed.try_cast("int"))
    return F.coalesce(real_number(text), F.when(trimmed.isin(_NOT_FINITE), trimmed.try_cast("double")))


def _fits(fields: Column) -> Column:
    """Whether a record has one field for each column, each empty or of its column's type."""
    ok = F.size(fields) == len(TARGET_SCHEMA.fields)
    for i, field in enumerate(TARGET_SCHEMA.fields):
        raw = F.get(fields, F.lit(i))
        ok = ok & ((F.trim(raw) == "") | _typed_field(raw, field.dataType).isNotNull())
    return ok


def positional_results(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, rejected) of archived result files read by position into the target's columns.

    The header line is skipped.  A file with any record of the wrong field count, any field that does
    not fit its column's type (such as 5.0 in an int column), or a quote that is never closed, is
    rejected whole.  Ids keep their text: spaces, leading zeros and, in double quotes, commas, doubled
    quotes and line breaks.
    """
    text = F.col("content").cast("string")
    records = F.regexp_extract_all(text, F.lit(_RECORD), F.lit(0))
    data = F.filter(F.slice(records, 2, F.greatest(F.size(records) - 1, F.lit(1))), lambda r: F.trim(r) != "")
    closed = F.length(F.replace(text, F.lit('"'), F.lit(""))) % 2 == F.length(text) % 2
    parsed = files.select("path", F.transform(data, _result_fields).alias("_records"), closed.alias("_closed"))
    checked = parsed.withColumn("_ok", F.col("_closed") & F.forall("_records", _fits))
    rejected = checked.where(~F.col("_ok")).select("path", F.lit("bad_field").alias("reason"))
    rows = checked.where("_ok").select("path", F.explode("_records").alias("_fields"))
    cols = [_typed_field(F.get("_fields", F.lit(i)), f.dataType).alias(f.name) for i, f in enumerate(TARGET_SCHEMA.fields)]
    return rows.select("path", *cols), rejected


def scan_csv_folder(spark, root: str) -> DataFrame:
    """Typed rows of every ``.csv`` file below a folder, fields matched by each file's header.

    Fails with Spark's path-not-found error when the folder does not exist.
    """
    from pacelake.sources.files import read_file_tree, select_files

    return staged_records(select_files(read_file_tree(spark, root), suffix=".csv"))
