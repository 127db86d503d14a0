"""Order files: whole files through Spark's readers, and landed lines parsed in place.

``read_*`` functions read CSV or JSON-lines files from a path with Spark's
file sources (split and parallel by file block). The ``*_lines`` functions
parse files that have already been landed as one row per line (source
file, line number, text), with Spark's per-line CSV and JSON parsers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.json import STRICT, is_json_object, typed_value, untyped
from orderlens.schema import ORDER_FIELD_NAMES, ORDER_SCHEMA

# CSV as written by the order exporters: comma separated, double quotes,
# a doubled quote inside a quoted field stands for one quote.
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
_JSON_OPTIONS = {"mode": "PERMISSIVE", "dateFormat": "yyyy-MM-dd"}


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType | None = ORDER_SCHEMA, **options: str
) -> DataFrame:
    """CSV files with a header; a given schema, or types inferred when ``schema`` is None.

    Fields that do not parse as their type are null; the rest of the row is kept.
    """
    reader = spark.read.options(header=True, **CSV_OPTIONS).options(**options)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).csv(path)


def read_json_lines(
    spark: SparkSession, path: str, schema: T.StructType | None = ORDER_SCHEMA, bad_record: str | None = None, **options: str
) -> DataFrame:
    """JSON Lines files; a given schema, or one inferred from the data when ``schema`` is None.

    ``bad_record`` names a column, added to a given schema, for the text of lines that do not parse.
    """
    reader = spark.read.options(**_JSON_OPTIONS).options(**options)
    if schema is not None and bad_record:
        schema = T.StructType([*schema.fields, T.StructField(bad_record, T.StringType())])
        reader = reader.option("columnNameOfCorruptRecord", bad_record)
    return reader.json(path) if schema is None else reader.schema(schema).json(path)


def read_xml(spark: SparkSession, path: str, row_tag: str = "order", schema: T.StructType | None = None) -> DataFrame:
    """XML files, one row per ``row_tag`` element; every field text unless a schema says otherwise.

    Surrounding white space is kept, as in the payload decoder.
    """
    record = schema or T.StructType([T.StructField(n, T.StringType(), True) for n in ORDER_FIELD_NAMES])
    return (
        spark.read.option("rowTag", row_tag)
        .option("ignoreSurroundingSpaces", "false")
        .option("mode", "FAILFAST")
        .schema(record)
        .xml(path)
    )


def _files_ending(lines: DataFrame, suffix: str) -> DataFrame:
    return lines.filter(F.col("source_file").endswith(suffix))


def _typed(text: Column, dtype: T.DataType) -> Column:
    """A text field as ``dtype``; text that does not parse gives null."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.DateType):
        return F.try_to_date(text, "yyyy-MM-dd")
    return text.try_cast(dtype)


def csv_order_lines(lines: DataFrame, schema: T.StructType = ORDER_SCHEMA) -> DataFrame:
    """Parse landed CSV lines (files ending in .csv) into typed order rows.

    Line 1 of each file is the header; it and empty lines yield no row. A
    trailing carriage return is dropped, an empty field is null, missing
    trailing fields are null and extra fields are ignored. Text is not
    trimmed.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    body = _files_ending(lines, ".csv").select(
        "source_file", "line_no", F.regexp_replace("line", "\r$", "").alias("line")
    )
    data = body.filter((F.col("line_no") > 1) & (F.col("line") != ""))
    parsed = data.select("source_file", "line_no", F.from_csv("line", text_schema.simpleString(), CSV_OPTIONS).alias("f"))
    return parsed.select(
        "source_file",
        "line_no",
        *[_typed(F.nullif(F.col(f"f.{f.name}"), F.lit("")), f.dataType).alias(f.name) for f in schema.fields],
    )


def csv_order_lines_inferred(lines: DataFrame) -> DataFrame:
    """Parse landed CSV lines, inferring each column's type from its values.

    A column becomes int when every non-empty value parses as int, else
    double when every value parses as double, else date when every value is
    a yyyy-MM-dd date, else text. Inference is one aggregate pass; the
    typed rows are then parsed as in :func:`csv_order_lines`.
    """
    text = csv_order_lines(lines, T.StructType([T.StructField(n, T.StringType(), True) for n in ORDER_FIELD_NAMES]))
    checks = []
    for n in ORDER_FIELD_NAMES:
        c = F.col(n)
        present = c.isNotNull()
        checks += [
            F.bool_and(~present | c.try_cast("int").isNotNull()).alias(f"{n}__int"),
            F.bool_and(~present | c.try_cast("double").isNotNull()).alias(f"{n}__double"),
            F.bool_and(~present | F.try_to_date(c, "yyyy-MM-dd").isNotNull()).alias(f"{n}__date"),
            F.count(c).alias(f"{n}__n"),
        ]
    # One row of flags: collecting it moves a handful of booleans, not data.
    flags = text.agg(*checks).first()
    inferred = []
    for n in ORDER_FIELD_NAMES:
        if flags[f"{n}__n"] == 0:
            dtype = T.StringType()
        elif flags[f"{n}__int"]:
            dtype = T.IntegerType()
        elif flags[f"{n}__double"]:
            dtype = T.DoubleType()
        elif flags[f"{n}__date"]:
            dtype = T.DateType()
        else:
            dtype = T.StringType()
        inferred.append(_typed(F.col(n), dtype).alias(n))
    return text.select("source_file", "line_no", *inferred)


def json_order_lines(lines: DataFrame, schema: T.StructType = ORDER_SCHEMA) -> DataFrame:
    """Parse landed JSON-lines (files ending in .jsonl) into typed order rows.

    Blank lines yield no row. A line that is one JSON object gives its
    fields (missing, null or wrongly typed values are null) and a null
    bad_record; any other line gives null fields and its text in bad_record.
    """
    data = _files_ending(lines, ".jsonl").filter(~F.col("line").rlike(r"^\s*$"))
    parsed = data.select(
        "source_file",
        "line_no",
        "line",
        is_json_object(F.col("line")).alias("ok"),
        F.from_json("line", untyped(schema), STRICT).alias("rec"),
    )
    return parsed.select(
        "source_file",
        "line_no",
        *[F.when(F.col("ok"), typed_value(F.col("rec")[f.name], f.dataType)).alias(f.name) for f in schema],
        F.when(~F.col("ok"), F.col("line")).alias("bad_record"),
    )


def run_csv_order_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    from orderlens.sources.tables import feed_lines

    return csv_order_lines(feed_lines(spark, tables_dir))


def run_csv_order_ingest_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    from orderlens.sources.tables import feed_lines

    return csv_order_lines_inferred(feed_lines(spark, tables_dir))


def run_json_lines_order_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    from orderlens.sources.tables import feed_lines

    return json_order_lines(feed_lines(spark, tables_dir))



# Reference SQL (DuckDB) over the stored feed_lines table.


def _json_lines_sql() -> str:
    from orderlens.sources.payloads import _json_fields_sql

    nulls = ", ".join(f"NULL AS {n}" for n in ORDER_FIELD_NAMES)
    return f"""
WITH l AS (
  SELECT source_file, line_no, line,
         json_valid(line) AND regexp_matches(line, '^\\s*\\{{') AS ok
  FROM feed_lines
  WHERE suffix(source_file, '.jsonl') AND NOT regexp_full_match(line, '\\s*')
)
SELECT source_file, line_no, {_json_fields_sql("CAST(line AS JSON)")}, NULL AS bad_record FROM l WHERE ok
UNION ALL
SELECT source_file, line_no, {nulls}, line AS bad_record FROM l WHERE NOT ok
"""


JSON_LINES_ORDERS_SQL = _json_lines_sql()
