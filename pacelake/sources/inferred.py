"""Reading JSON exports and staged CSV files whose fields are not known beforehand.

Every file becomes one row that holds its records as lists of (field, text value).  One aggregation
over all values then finds each field's type, and each format is written as one table whose columns
are all fields found, or those of a schema that the caller gives.  Field names keep their case, so
``Id`` and ``id`` are two fields.

A value is missing when it is JSON null or empty text.  If an object repeats a key, its last value
counts; if a CSV header repeats a name, the first column does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pacelake.functions.dates import parse_mdy
from pacelake.functions.numbers import NUMBER_SHAPE, real_number, whole_number
from pacelake.sources.delimited import split_fields, split_lines
from pacelake.sources.exports import decode_documents, with_elements

_DIGITS = r"^[+-]?[0-9]+\z"


def _last_values(record: Column) -> Column:
    """An object's (key, value) pairs, without those whose key comes again later."""
    pairs = F.map_entries(record)
    keys = F.map_keys(record)

    def is_last(pair: Column, i: Column) -> Column:
        return ~F.array_contains(F.slice(keys, i + 2, F.size(keys)), pair["key"])

    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), pairs).otherwise(F.filter(pairs, is_last))


def json_documents(files: DataFrame) -> DataFrame:
    """(path, format, header, records, reason) of JSON arrays of objects, invalid UTF-8 bytes dropped first."""
    docs = with_elements(decode_documents(files, lossy=True), "map<string,string>")
    return docs.select(
        "path",
        F.lit("json").alias("format"),
        F.array().cast("array<string>").alias("header"),
        F.transform("elements", _last_values).alias("records"),
        F.when(F.col("elements").isNull(), F.lit("unreadable")).alias("reason"),
    )


def csv_documents(files: DataFrame) -> DataFrame:
    """(path, format, header, records, reason) of CSV files with a header line; fields are trimmed of spaces."""
    lines = files.select("path", split_lines(F.col("content")).alias("_lines"))
    headed = lines.withColumn("header", split_fields(F.element_at("_lines", 1)))
    data = F.filter(F.slice("_lines", 2, F.greatest(F.size("_lines") - 1, F.lit(1))), lambda l: F.trim(l) != "")

    def record(line: Column) -> Column:
        fields = split_fields(line)
        named = F.transform(F.col("header"), lambda name, i: F.struct(name.alias("key"), F.get(fields, i).alias("value")))
        return F.filter(named, lambda f, i: f["key"].isNotNull() & (F.array_position("header", f["key"]) == i + 1))

    return headed.select(
        "path",
        F.lit("csv").alias("format"),
        F.filter("header", lambda name: name.isNotNull()).alias("header"),
        F.transform(data, record).alias("records"),
        F.lit(None).cast("string").alias("reason"),
    )


def found_fields(docs: DataFrame) -> DataFrame:
    """(format, field, type, files, filled) of every field in the accepted documents.

    ``files`` counts the files that have the field and ``filled`` its values.  ``type`` is ``bigint``
    when every value is a whole number of 64 bits written without point or exponent, else ``double``
    when every value is a number, else ``string``.  Quoted numbers are numbers.  Values are counted
    per file first, so neither a common field nor a large file reaches one task as rows.
    """
    accepted = docs.where(F.col("reason").isNull())
    pairs = accepted.select("format", "path", F.explode(F.flatten("records")).alias("pair"))
    value = F.when(F.col("pair.value") != "", F.trim(F.col("pair.value")))
    values = pairs.select("format", "path", F.col("pair.key").alias("field"), value.alias("value"))
    named = accepted.select("format", "path", F.explode("header").alias("field"), F.lit(None).cast("string").alias("value"))
    # Null, and so ignored, where there is no value.
    whole = F.when(F.col("value").isNotNull(), F.col("value").rlike(_DIGITS) & F.col("value").try_cast("bigint").isNotNull())
    per_file = values.unionByName(named).groupBy("format", "field", "path").agg(
        F.count("value").alias("filled"),
        F.bool_and(whole).alias("whole"),
        F.bool_and(F.col("value").rlike(NUMBER_SHAPE)).alias("number"),
    )
    kind = F.when(F.bool_and("whole"), "bigint").when(F.bool_and("number"), "double").otherwise("string")
    return per_file.groupBy("format", "field").agg(
        kind.alias("type"), F.count(F.lit(1)).alias("files"), F.sum("filled").alias("filled")
    )


def inferred_schema(fields: DataFrame, file_format: str) -> T.StructType:
    """The schema of one format's table from :func:`found_fields`, by field name."""
    rows = fields.where(F.col("format") == file_format).select("field", "type").collect()
    return T.StructType([T.StructField(r["field"], T._parse_datatype_string(r["type"])) for r in sorted(rows)])


def as_type(text: Column, kind: T.DataType) -> Column:
    """A text value as a column type, null when it does not fit; dates may be ISO or month/day/year."""
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.IntegralType):
        return whole_number(text).try_cast(kind)
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        return real_number(text).cast(kind)
    if isinstance(kind, T.DateType):
        return F.coalesce(parse_mdy(text), F.try_to_date(text, "yyyy-MM-dd"))
    return F.trim(text).try_cast(kind)


def write_table(spark: SparkSession, documents: str, file_format: str, schema: T.StructType, path: str) -> DataFrame:
    """Write all records of one format as a Parquet table with the given columns.

    ``documents`` is the folder of staged documents.  A field that a record lacks is null, and so is a
    value that does not fit its column.  Returns (field, misfits): how many such values each column had.
    The table is written by a session that tells ``Id`` from ``id``.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.caseSensitive", "true")
    session.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    docs = session.read.parquet(documents).where(F.col("reason").isNull() & (F.col("format") == file_format))
    rows = docs.select(F.explode("records").alias("record")).select(F.map_from_entries("record").alias("record"))
    texts = {f.name: F.when(F.col("record")[f.name] != "", F.col("record")[f.name]) for f in schema.fields}
    rows.select(*[as_type(texts[f.name], f.dataType).alias(f.name) for f in schema.fields]).write.parquet(path)
    lost = [
        F.struct(
            F.lit(f.name).alias("field"),
            F.count_if(texts[f.name].isNotNull() & as_type(texts[f.name], f.dataType).isNull()).alias("misfits"),
        )
        for f in schema.fields
    ]
    counts = rows.agg(F.array(*lost).alias("lost")).select(F.inline("lost")).collect()
    return spark.createDataFrame(counts, "field string, misfits long")
