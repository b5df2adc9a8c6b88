"""Readers of the stored input tables.

Each reader selects its columns by name, so Parquet scans read only what a
query uses and a table with extra columns still loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.schema import EVENT_COLUMNS, EVENT_SCHEMA, TOPIC_SCHEMA, CSV_LINE_SCHEMA
from shoplens.session import join_path
from shoplens.streaming.epochs import committed_epochs, write_epoch

EVENTS_TABLE = "shop_events"
MESSAGES_TABLE = "event_messages"
CSV_LINES_TABLE = "event_csv_lines"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a stored table ``name`` inside ``tables_dir``."""
    return join_path(tables_dir, f"{name}.parquet")


def normalize_events(df: DataFrame) -> DataFrame:
    """The nine event columns by name with their declared types.

    ``price`` becomes a double (text that is not a number becomes NULL) and a
    missing ``category_code`` column is supplied as NULL.
    """
    cols = []
    for field in EVENT_SCHEMA.fields:
        if field.name in df.columns:
            c = F.col(field.name)
            if field.name == "price":
                c = c.try_cast("double") if df.schema[field.name].dataType.simpleString() != "double" else c
            else:
                c = c.cast("string")
        else:
            c = F.lit(None).cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event table as nine typed columns."""
    return normalize_events(spark.read.parquet(table_path(tables_dir, EVENTS_TABLE)))


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored event topic with the columns a Kafka source delivers."""
    df = spark.read.parquet(table_path(tables_dir, MESSAGES_TABLE))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TOPIC_SCHEMA.fields])


def read_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text lines of the CSV export files."""
    df = spark.read.parquet(table_path(tables_dir, CSV_LINES_TABLE))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CSV_LINE_SCHEMA.fields])


def sql_query(ev: DataFrame, sql: str, view: str = "ecommerce_events") -> DataFrame:
    """Register the events as a temporary view and answer SQL over it."""
    ev.createOrReplaceTempView(view)
    return ev.sparkSession.sql(sql)


def write_reports(reports: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Write each report as Parquet below ``root`` and return where each went.

    Each run adds a version of its own and removes none; ``newest_report`` reads the last one that is complete.
    """
    return {name: write_epoch(df, join_path(root, name), 0, 0) for name, df in reports.items()}


def newest_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The rows of the newest complete version of a report below ``root``."""
    versions = committed_epochs(spark, join_path(root, name))
    if not versions:
        raise FileNotFoundError(f"no report {name} under {root}")
    return spark.read.parquet(versions[0])


__all__ = [
    "sql_query",
    "write_reports",
    "EVENT_COLUMNS",
    "normalize_events",
    "newest_report",
    "read_csv_lines",
    "read_events",
    "read_messages",
    "table_path",
]
