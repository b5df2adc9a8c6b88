"""CSV exports: readers for files on storage and a parser for stored export lines.

A stored export is a table of text lines (``file_name``, ``line_number``,
``line``). Line 1 of each file is its header, and the header's names decide
which field holds which column, so files with and without ``category_code``
read alike. Each data line is parsed by Spark's own CSV parser
(``from_csv``), which handles quoted fields with commas and doubled quotes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions import parse_time_multi
from shoplens.schema import EVENT_COLUMNS

# Text that reads wholly as a plain decimal number.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
BOM = "﻿"
# A whole quoted field, with the comma before it.
QUOTED_FIELD = r'(^|,)"[^"]*+(?:""[^"]*+)*+"(?=,|$)'
# RFC 4180 quoting: a quote inside a quoted field is written twice.
#: Headers, one a file, that are sent to every task; with more, lines and headers are shuffled by file.
MOST_HEADERS = 200_000
CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def scan_fields(spark: SparkSession, path: str, columns=EVENT_COLUMNS) -> DataFrame:
    """Text fields of CSV files, named by each file's own header; a column that a header lacks is NULL.

    A file's header is its line that names the first of ``columns``.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.regexp_replace("value", "\r$", "").alias("text")
    )
    headers = lines.filter(F.array_contains(_names(_header("text")), columns[0]))
    return _named_fields(lines, headers.groupBy("file_name").agg(F.min(_header("text")).alias("header")), columns).select(*columns)


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Typed event rows of CSV files with headers, older exports included; bad numbers become NULL."""
    return _typed(scan_fields(spark, path))


def csv_scan_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Rows of CSV files with column types inferred from the data (a full extra pass)."""
    return infer_types(scan_fields(spark, path))


def decimal_or_null(text) -> F.Column:
    """A double from text that reads wholly as a decimal number, else NULL."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def _record_schema(width: int) -> str:
    return ", ".join(f"f{i} STRING" for i in range(width))


def _header(text) -> F.Column:
    return F.regexp_replace(text, f"^{BOM}", "")


def _names(header) -> F.Column:
    return F.split(F.regexp_replace(header, '"', ""), ",")


def _named_fields(lines: DataFrame, headers: DataFrame, columns) -> DataFrame:
    """Parse the data lines in ``text`` and name their fields by ``headers`` (file_name, header).

    The widest header sets how many fields are read, by a small job over the header lines, which also counts them.
    """
    names = _names("header")
    width, files = headers.select(F.max(F.size(names)), F.count("*")).first()
    width = width or len(columns)
    places = [F.size(names).alias("header_fields")] + [F.array_position(names, F.lit(c)).cast("int").alias(f"_pos_{c}") for c in columns]
    headers = headers.select("file_name", "header", *places)
    joined = lines.join(F.broadcast(headers) if files <= MOST_HEADERS else headers, "file_name")
    rows = joined.filter((F.trim("text") != F.lit("")) & (_header("text") != F.col("header")))
    rows = rows.withColumn("_r", F.from_csv(F.col("text"), _record_schema(width), CSV_OPTIONS))
    fields = F.array(*[F.col(f"_r.f{i}") for i in range(width)])
    named = [
        F.nullif(F.when(F.col(f"_pos_{c}") > 0, F.element_at(fields, F.col(f"_pos_{c}"))), F.lit("")).alias(c) for c in columns
    ]
    return rows.select(*[c for c in lines.columns if c != "text"], "header_fields", *named)


def split_export_lines(lines: DataFrame, columns=EVENT_COLUMNS) -> DataFrame:
    """Data lines of the exports as text fields named by each file's header.

    Output: ``file_name``, ``line_number`` and one text column per wanted
    column; a column the header lacks is NULL, as is an empty field. Blank
    lines and repeated header lines are dropped; a trailing carriage return
    and a leading byte-order mark are removed.
    """
    cleaned = lines.select("file_name", "line_number", F.regexp_replace("line", "\r$", "").alias("text"))
    headers = cleaned.filter(F.col("line_number") == 1).select("file_name", _header("text").alias("header"))
    return _named_fields(cleaned.filter(F.col("line_number") > 1), headers, columns).drop("header_fields")


def _typed(fields: DataFrame) -> DataFrame:
    return fields.withColumn("price", decimal_or_null(F.col("price")))


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Typed event rows of the exports: file_name, line_number and the nine event columns."""
    return _typed(split_export_lines(lines))


def check_export_lines(lines: DataFrame) -> DataFrame:
    """Data lines of the exports as they are stored, their text fields, and the first problem that each has.

    ``problem`` is ``fields`` (more or fewer than the header has, or a quote that never closes), ``event_time`` or
    ``price`` (a text that doesn't read as one, or a negative price), else NULL. Empty fields are no problem.
    """
    cleaned = lines.withColumn("text", F.regexp_replace("line", "\r$", ""))
    headers = cleaned.filter(F.col("line_number") == 1).select("file_name", _header("text").alias("header"))
    # With its quoted fields emptied, a line has one comma between fields, and a field that opens a quote never closes it.
    bare = F.regexp_replace("text", QUOTED_FIELD, "$1")
    counted = cleaned.withColumn("own_fields", F.when(~bare.rlike('(^|,)"'), F.regexp_count(bare, F.lit(",")) + 1))
    rows = _named_fields(counted.filter(F.col("line_number") > 1), headers, EVENT_COLUMNS)
    price = decimal_or_null(F.col("price"))
    problem = (
        F.when(~F.col("own_fields").eqNullSafe(F.col("header_fields")), "fields")
        .when(F.col("event_time").isNotNull() & parse_time_multi("event_time").isNull(), "event_time")
        .when(F.col("price").isNotNull() & ~F.coalesce(price >= 0, F.lit(False)), "price")
    )
    return rows.withColumn("problem", problem).drop("own_fields", "header_fields")


# Candidate types for inference, narrowest first, with the test a value must pass.
INFERENCE_ORDER = (
    ("int", lambda c: c.try_cast("int").isNotNull()),
    ("bigint", lambda c: c.try_cast("bigint").isNotNull()),
    ("double", lambda c: c.try_cast("double").isNotNull()),
    ("timestamp", lambda c: c.try_cast("timestamp").isNotNull()),
)


def infer_types(df: DataFrame) -> DataFrame:
    """Cast text columns to the narrowest type every non-NULL value reads as.

    One aggregate decides all columns (a job at call time, as schema
    inference is); columns with no value that fits stay text.
    """
    cols = [c for c in df.columns if isinstance(df.schema[c].dataType, T.StringType)]
    checks = []
    for c in cols:
        col = F.col(c)
        for name, test in INFERENCE_ORDER:
            checks.append(F.coalesce(F.bool_and(col.isNull() | test(col)), F.lit(False)).alias(f"{c}__{name}"))
    fits = df.agg(*checks).first().asDict() if checks else {}
    out = []
    for c in df.columns:
        chosen = None
        if c in cols:
            chosen = next((name for name, _ in INFERENCE_ORDER if fits.get(f"{c}__{name}")), None)
        out.append(F.col(c).try_cast(chosen).alias(c) if chosen else F.col(c))
    return df.select(*out)
