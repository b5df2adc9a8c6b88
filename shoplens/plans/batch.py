"""Batch jobs over the stored event table ``shop_events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import parse_event_time
from shoplens.operators import catalog, customers, forecast, journeys, profiling, related, reports, transforms, windows
from shoplens.schema import EVENT_COLUMNS
from shoplens.session import checkpoint_root, join_path, new_job_dir
from shoplens.sources.messages import decode_messages
from shoplens.sources.tables import EVENTS_TABLE, normalize_events, read_events, read_messages, table_path, write_reports


def _ev(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_events(spark, tables_dir)


def views_per_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.views_per_brand(_ev(spark, tables_dir))


def cart_per_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cart_per_brand(_ev(spark, tables_dir))


def purchase_per_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.purchase_per_brand(_ev(spark, tables_dir))


def brand_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.brand_report(_ev(spark, tables_dir))


def category_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_report(_ev(spark, tables_dir))


def brand_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.brand_stats(_ev(spark, tables_dir))


def type_brand_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.type_brand_counts(_ev(spark, tables_dir))


def funnel_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.funnel_stages(_ev(spark, tables_dir))


def conversion_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.conversion_rates(_ev(spark, tables_dir))


def brand_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.brand_series(_ev(spark, tables_dir))


def brand_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.brand_leaderboard(_ev(spark, tables_dir))


def session_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.session_metrics(_ev(spark, tables_dir))


def category_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_conversion(_ev(spark, tables_dir))


def price_band_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.price_band_conversion(_ev(spark, tables_dir))


def duplicate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.duplicate_events(_ev(spark, tables_dir))


def clean_events(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the de-duplicated, time-parsed events as a Parquet table and return it."""
    path = out_path or join_path(new_job_dir(spark, "clean_events"), "clean_events")
    transforms.clean_events(_ev(spark, tables_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def event_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transforms.event_preview(_ev(spark, tables_dir))


def sample_events(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Five random events; a row's file and place decide, so that one seed gives one sample however the scan is split."""
    stored = spark.read.parquet(table_path(tables_dir, EVENTS_TABLE))
    placed = stored.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    return normalize_events(transforms.sample_rows(placed, 0.01, 5, seed, ["_file", "_row"]))


def session_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each session got from view to cart to purchase, and the share of sessions at each stage."""
    return reports.session_funnel(transforms.with_event_time(_ev(spark, tables_dir)))


def dataset_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.dataset_overview(_ev(spark, tables_dir))


def schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.schema_report(_ev(spark, tables_dir))


def describe_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.describe_columns(_ev(spark, tables_dir))


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.describe_numeric(_ev(spark, tables_dir))


def price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.column_summary(_ev(spark, tables_dir), "price")


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.null_counts(_ev(spark, tables_dir))


def null_percentages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.null_percentages(_ev(spark, tables_dir))


def empty_string_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.empty_string_counts(_ev(spark, tables_dir))


def event_type_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.event_type_distribution(_ev(spark, tables_dir))


def brand_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.brand_distribution(_ev(spark, tables_dir))


def top_category_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.top_category_distribution(_ev(spark, tables_dir))


def price_stats_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.price_stats_approx(_ev(spark, tables_dir))


def price_stats_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.price_stats_exact(_ev(spark, tables_dir))


def price_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.price_histogram(_ev(spark, tables_dir))


def cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.cardinality(_ev(spark, tables_dir))


def cardinality_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.cardinality_approx(_ev(spark, tables_dir))


def column_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.column_completeness(_ev(spark, tables_dir))


def quality_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.quality_score(_ev(spark, tables_dir))


def key_uniqueness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.key_uniqueness(_ev(spark, tables_dir))


def _timed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transforms.with_event_time(_ev(spark, tables_dir), strict=True)


def window_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.window_event_counts(_timed(spark, tables_dir), "2 seconds")


def hourly_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.window_event_counts(_timed(spark, tables_dir), "1 hour")


def window_brand_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.window_brand_metrics(_timed(spark, tables_dir), "2 seconds")


def window_category_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.window_category_metrics(_timed(spark, tables_dir), "2 seconds")


def event_counts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.event_counts_table(_timed(spark, tables_dir), "2 seconds")


def hourly_brand_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.window_brand_users_approx(_timed(spark, tables_dir), "1 hour")


def hourly_brand_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand funnel per hour of event time, for trend charts of the brand report."""
    return windows.window_brand_funnel(_timed(spark, tables_dir), "1 hour")


def brand_windows_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity per hour of event time, brand and event type, with exact distinct users."""
    return windows.window_brand_metrics(_timed(spark, tables_dir), "1 hour")


def view_to_purchase_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.view_to_purchase_time(_timed(spark, tables_dir))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.cohort_retention(_timed(spark, tables_dir))


def unified_brand_view(spark: SparkSession, tables_dir: str, reports_dir: str | None = None) -> DataFrame:
    """One brand funnel from the stored history until the topic starts, and from the topic after that.

    The view is saved below ``reports_dir``, by default the folder ``reports`` under the checkpoint folder, where
    ``newest_report`` finds it. Without messages the history alone counts.
    """
    messages = read_messages(spark, tables_dir)
    start = messages.select(F.min("timestamp")).scalar()
    at = parse_event_time("event_time")
    history = _ev(spark, tables_dir).where(at.isNotNull() & F.coalesce(at < start, F.lit(True)))
    live = decode_messages(messages).where(at >= start).select(*EVENT_COLUMNS)
    events = history.select(*EVENT_COLUMNS).union(live).withColumn("brand", F.nullif("brand", F.lit("")))
    view = {"unified_brand_view": reports.brand_funnel(events)}
    return spark.read.parquet(*write_reports(view, reports_dir or join_path(checkpoint_root(spark), "reports")).values())


def event_profile_report(spark: SparkSession, tables_dir: str, job_dir: str | None = None) -> DataFrame:
    """The whole data profile of the stored event table, written once as one long table of report rows."""
    root = job_dir or new_job_dir(spark, "event_profile_report")
    out = join_path(root, "profile")
    profile = profiling.profile_dataset(_ev(spark, tables_dir))
    profiling.flatten_profile(profile).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).orderBy("report", "position")


def parse_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct event_time text with the instant of its first matching spelling."""
    from shoplens.functions import parse_time_multi

    texts = _ev(spark, tables_dir).select("event_time").filter(F.col("event_time").isNotNull()).distinct()
    return texts.select("event_time", parse_time_multi("event_time").alias("event_timestamp"))


def _timed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ev(spark, tables_dir).withColumn("event_timestamp", parse_event_time("event_time"))


def product_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price history of every product, with the purchases made while each price was valid and how many paid less."""
    return catalog.price_history(_timed(spark, tables_dir))


def drilldown_cube(spark: SparkSession, tables_dir: str, job_dir: str | None = None) -> DataFrame:
    """Events, revenue, users and median price for every combination of date, category and brand, for a dashboard's drill-down.

    The finest figures are kept as the table ``summaries`` of the job folder, from which any range of dates can be answered.
    """
    path = join_path(job_dir or new_job_dir(spark, "drilldown_cube"), "summaries")
    catalog.event_summaries(_timed(spark, tables_dir)).write.mode("errorifexists").parquet(path)
    return catalog.merged_summaries(spark.read.parquet(path))


def category_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many sales depend on each category: those lost if sessions that reach it ended there."""
    return catalog.category_influence(_timed(spark, tables_dir))


def related_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommendations: for every product, the ten products that most often occur in the same sessions."""
    return related.related_products(_ev(spark, tables_dir))


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers scored by how recently, how often and for how much they bought, for targeted campaigns."""
    return customers.customer_segments(_timed(spark, tables_dir))


def churn_scores(spark: SparkSession, tables_dir: str, job_dir: str | None = None) -> DataFrame:
    """Users who will probably not return within two weeks, for win-back campaigns, with a test on the last two weeks.

    What is known of each user is kept as the table ``activity`` of the job folder, since the models read it several times.
    """
    path = join_path(job_dir or new_job_dir(spark, "churn_scores"), "activity")
    customers.user_activity(_timed(spark, tables_dir)).write.mode("errorifexists").parquet(path)
    return customers.churn_scores(spark.read.parquet(path))


def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected daily sales per category for the coming week, for stock planning, with a test on the last week."""
    return forecast.demand_forecast(_timed(spark, tables_dir))
