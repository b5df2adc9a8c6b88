"""Jobs over the CSV export lines: typed rows, inferred scan, batch reports and the profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import parse_time_multi
from shoplens.operators import profiling, reports
from shoplens.operators.transforms import sort_report
from shoplens.schema import EVENT_COLUMNS
from shoplens.session import checkpoint_root, join_path, new_job_dir
from shoplens.sources.csv import check_export_lines, decimal_or_null, infer_types, parse_export_lines, split_export_lines
from shoplens.sources.tables import read_csv_lines, sql_query, write_reports

EVENTS_VIEW = "ecommerce_events"


def write_export_rows(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Parse the exports once, write the typed rows as Parquet at ``path`` and read them back."""
    parse_export_lines(read_csv_lines(spark, tables_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def csv_event_rows(spark: SparkSession, tables_dir: str, job_dir: str | None = None) -> DataFrame:
    """Typed event rows of the CSV exports, one per data line, kept as a Parquet table."""
    root = job_dir or new_job_dir(spark, "csv_event_rows")
    return write_export_rows(spark, tables_dir, join_path(root, "events"))


def csv_validated_load(spark: SparkSession, tables_dir: str, job_dir: str | None = None) -> DataFrame:
    """Load the data lines that meet the schema as typed events; keep the others aside and return them.

    Writes the tables ``events`` and ``quarantine``. Each data line goes to one of them.
    """
    root = job_dir or new_job_dir(spark, "csv_validated_load")
    lines = check_export_lines(read_csv_lines(spark, tables_dir))
    good = lines.where("problem is null").withColumn("price", decimal_or_null(F.col("price")))
    typed = good.select("line_id", "file_name", "line_number", *EVENT_COLUMNS, parse_time_multi("event_time").alias("event_timestamp"))
    typed.write.parquet(join_path(root, "events"))
    bad = lines.where("problem is not null").select("line_id", "file_name", "line_number", "line", "problem")
    bad.write.parquet(join_path(root, "quarantine"))
    return spark.read.parquet(join_path(root, "quarantine"))


def csv_inferred_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exports with column types inferred from the data, as a single-machine profiler reads them."""
    fields = split_export_lines(read_csv_lines(spark, tables_dir))
    return infer_types(fields.select(*EVENT_COLUMNS))


REPORTS = {
    "views_per_brand": reports.views_per_brand,
    "cart_per_brand": reports.cart_per_brand,
    "purchase_per_brand": reports.purchase_per_brand,
    "brand_report": reports.brand_report,
    "category_report": reports.category_report,
}


def csv_batch_reports(
    spark: SparkSession, tables_dir: str, job_dir: str | None = None, reports_dir: str | None = None
) -> DataFrame:
    """Read the exports, expose them as one SQL view, save the five reports as Parquet; return the brand funnel.

    Reports go to ``reports_dir``, by default the folder ``reports`` under the checkpoint folder, where
    ``newest_report`` finds the last version of each.
    """
    root = job_dir or new_job_dir(spark, "csv_batch_reports")
    events = write_export_rows(spark, tables_dir, join_path(root, "events"))
    view = sql_query(events, f"SELECT {', '.join(EVENT_COLUMNS)} FROM {EVENTS_VIEW}", EVENTS_VIEW)
    paths = write_reports(
        {name: report(view) for name, report in REPORTS.items()}, reports_dir or join_path(checkpoint_root(spark), "reports")
    )
    return sort_report(spark.read.parquet(paths["brand_report"]), "revenue", tie_keys="brand")


def csv_profile_report(spark: SparkSession, tables_dir: str, job_dir: str | None = None) -> DataFrame:
    """The whole data profile of the exports, read once and kept; one long table of report rows."""
    root = job_dir or new_job_dir(spark, "csv_profile_report")
    events = write_export_rows(spark, tables_dir, join_path(root, "events")).select(*EVENT_COLUMNS)
    profile = profiling.profile_dataset(events)
    out = join_path(root, "profile")
    profiling.flatten_profile(profile).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).orderBy("report", "position")
