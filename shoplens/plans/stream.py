"""Stream jobs over the event topic, and replays of the stored event table.

Each job runs its queries until the available input is consumed
(``availableNow``), under a job folder in ``spark.checkpoint.dir`` that holds
the checkpoints and the tables the queries keep. A production deployment
passes a Kafka ``TopicSpec`` and a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions import parse_event_time, parse_time_multi
from shoplens.operators import reports, series, windows
from shoplens.schema import EVENT_SCHEMA
from shoplens.session import join_path, new_job_dir
from shoplens.sources.messages import (
    PLACE,
    TopicSpec,
    decode_messages,
    encode_events,
    encode_rows,
    message_text,
    messages_in_order,
    publish,
    topic_batch,
    topic_stream,
)
from shoplens.sources.tables import MESSAGES_TABLE, read_events, read_messages, table_path, write_reports
from shoplens.streaming.pipeline import StreamQuery, run_queries, timed_events, with_watermark
from shoplens.streaming.replay import replay
from shoplens.streaming.serving import KeyedTable

WINDOW = "2 seconds"
WATERMARK = "10 seconds"


def _with_field(schema: T.StructType, name: str, kind: T.DataType = T.TimestampType()) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(name, kind, True)])


def message_topic(tables_dir: str) -> TopicSpec:
    """The stored event topic, be it one file or a folder of files."""
    # A stream takes the plain path of a folder only; a pattern that matches one name may stand for either.
    return TopicSpec.folder(table_path(tables_dir, f"{{{MESSAGES_TABLE}}}"), "shop-events")


def _decoded_stream(spark: SparkSession, topic: TopicSpec) -> DataFrame:
    return decode_messages(topic_stream(spark, topic, starting="earliest"))


def _windowed(sdf: DataFrame) -> DataFrame:
    return with_watermark(timed_events(sdf), WATERMARK)


def stream_decode_events(spark: SparkSession, tables_dir: str, job_dir: str | None = None) -> DataFrame:
    """Decode every topic message as a stream into a Parquet table and return it."""
    root = job_dir or new_job_dir(spark, "stream_decode_events")
    out = join_path(root, "decoded")
    q = StreamQuery("decode_events", _decoded_stream(spark, message_topic(tables_dir)), output_mode="append",
                    sink_format="parquet", sink_path=out)
    run_queries(spark, [q], join_path(root, "checkpoints"))
    return spark.read.schema(q.frame.schema).parquet(out)


def window_tables(root: str) -> dict[str, KeyedTable]:
    """The tables kept by the three window queries."""
    return {
        "event_type_windows": KeyedTable(join_path(root, "event_type_windows"), ["window_start", "event_type"]),
        "brand_windows": KeyedTable(join_path(root, "brand_windows"), ["window_start", "brand", "event_type"]),
        "category_windows": KeyedTable(join_path(root, "category_windows"), ["window_start", "top_category"]),
    }


def run_window_pipeline(spark: SparkSession, topic: TopicSpec, root: str, which=None, trigger=None) -> dict[str, KeyedTable]:
    """Decode one topic and run the event-type, brand and category window queries together."""
    events = _windowed(_decoded_stream(spark, topic))
    frames = {
        "event_type_windows": windows.window_event_counts(events, WINDOW),
        "brand_windows": windows.window_brand_metrics(events, WINDOW),
        "category_windows": windows.window_category_metrics(events, WINDOW),
    }
    tables = window_tables(root)
    names = which or list(frames)
    queries = [StreamQuery(n, frames[n], tables[n].handler()) for n in names]
    run_queries(spark, queries, join_path(root, "checkpoints"), trigger)
    return {n: tables[n] for n in names}


def stream_window_aggregates(spark: SparkSession, tables_dir: str, job_dir: str | None = None) -> DataFrame:
    """Run the three window queries; return the final event-type window table."""
    root = job_dir or new_job_dir(spark, "stream_window_aggregates")
    tables = run_window_pipeline(spark, message_topic(tables_dir), root)
    return tables["event_type_windows"].read(spark)


def stream_brand_windows(spark: SparkSession, tables_dir: str, job_dir: str | None = None) -> DataFrame:
    """Streaming activity per window, brand and event type."""
    root = job_dir or new_job_dir(spark, "stream_brand_windows")
    return run_window_pipeline(spark, message_topic(tables_dir), root, ["brand_windows"])["brand_windows"].read(spark)


def stream_category_windows(spark: SparkSession, tables_dir: str, job_dir: str | None = None) -> DataFrame:
    """Streaming activity and purchases per window and top-level category."""
    root = job_dir or new_job_dir(spark, "stream_category_windows")
    tables = run_window_pipeline(spark, message_topic(tables_dir), root, ["category_windows"])
    return tables["category_windows"].read(spark)


def stream_event_counts_serving(spark: SparkSession, tables_dir: str, job_dir: str | None = None) -> DataFrame:
    """Keep the event_counts serving table, one row per window upserted by row key."""
    root = job_dir or new_job_dir(spark, "stream_event_counts_serving")
    frame = windows.event_counts_table(_windowed(_decoded_stream(spark, message_topic(tables_dir))), WINDOW)
    table = KeyedTable(join_path(root, "event_counts"), ["row_key"])
    run_queries(spark, [StreamQuery("event_counts", frame, table.handler())], join_path(root, "checkpoints"))
    return table.read(spark)


def stream_brand_analytics_serving(spark: SparkSession, tables_dir: str, job_dir: str | None = None) -> DataFrame:
    """Keep the brand_analytics serving table: the brand funnel over the whole stream, by brand."""
    root = job_dir or new_job_dir(spark, "stream_brand_analytics_serving")
    frame = reports.brand_funnel(_decoded_stream(spark, message_topic(tables_dir)))
    table = KeyedTable(join_path(root, "brand_analytics"), ["brand"])
    run_queries(spark, [StreamQuery("brand_analytics", frame, table.handler())], join_path(root, "checkpoints"))
    return table.read(spark).select(
        "brand", "views", "carts", "purchases", "revenue", "view_to_cart_rate", "view_to_purchase_rate"
    )


def _bucket_table(spark: SparkSession, tables_dir: str, root: str) -> KeyedTable:
    frame = windows.live_counts(_decoded_stream(spark, message_topic(tables_dir)), "arrival_timestamp", "1 second")
    table = KeyedTable(join_path(root, "live_buckets"), ["bucket_start"])
    run_queries(spark, [StreamQuery("live_buckets", frame, table.handler())], join_path(root, "checkpoints"))
    return table


def stream_live_counts(spark: SparkSession, tables_dir: str, job_dir: str | None = None) -> DataFrame:
    """Per-second view, cart and purchase counts by arrival time, stored as a bucket table."""
    root = job_dir or new_job_dir(spark, "stream_live_counts")
    return _bucket_table(spark, tables_dir, root).read(spark).orderBy("bucket_start")


def live_dashboard_feed(spark: SparkSession, tables_dir: str, job_dir: str | None = None) -> DataFrame:
    """Bucket table from the stream, with labels and totals over the last 100 bucket rows.

    The newest 100 bucket rows, oldest first, are stored for charts as the report ``recent_series`` of the job folder.
    """
    root = job_dir or new_job_dir(spark, "live_dashboard_feed")
    buckets = _bucket_table(spark, tables_dir, root).read(spark)
    write_reports({"recent_series": series.recent_series(buckets, 100)}, root)
    return series.dashboard_feed(buckets, 100)


def stream_running_totals(spark: SparkSession, tables_dir: str, job_dir: str | None = None) -> DataFrame:
    """Counters since the stream began, kept across restarts by the checkpoint."""
    root = job_dir or new_job_dir(spark, "stream_running_totals")
    decoded = _decoded_stream(spark, message_topic(tables_dir))
    frame = windows.running_totals(decoded)
    table = KeyedTable(join_path(root, "running_totals"), [])
    run_queries(spark, [StreamQuery("running_totals", frame, table.handler(), output_mode="complete")],
                join_path(root, "checkpoints"))
    return table.read(spark)


def publish_window_aggregates(spark: SparkSession, tables_dir: str, job_dir: str | None = None,
                              out_topic: TopicSpec | None = None) -> DataFrame:
    """Send the event-type window rows to a second topic as keyed JSON messages."""
    root = job_dir or new_job_dir(spark, "publish_window_aggregates")
    target = out_topic or TopicSpec.output_folder(join_path(root, "window-topic"), "shop-event-windows")
    frame = windows.window_event_counts(_windowed(_decoded_stream(spark, message_topic(tables_dir))), WINDOW)

    def _send(batch: DataFrame, epoch_id: int) -> None:
        publish(encode_rows(batch.orderBy("window_start"), "event_type"), target, epoch_id)

    run_queries(spark, [StreamQuery("window_publisher", frame, _send)], join_path(root, "checkpoints"))
    return message_text(topic_batch(spark, target).orderBy("partition", "offset"))


def event_replay_publish(spark: SparkSession, tables_dir: str, job_dir: str | None = None,
                         out_topic: TopicSpec | None = None, batches: int | None = None,
                         rows_per_batch: int | None = None) -> DataFrame:
    """Publish stored events once to the topic, in event-time order, one bounded batch at a time.

    Rows without a readable event time are published last.
    """
    root = job_dir or new_job_dir(spark, "event_replay_publish")
    target = out_topic or TopicSpec.output_folder(join_path(root, "topic"), "shop-events")
    ev = read_events(spark, tables_dir).withColumn("_order_ts", parse_time_multi("event_time"))

    def _send(batch: DataFrame, epoch_id: int) -> None:
        publish(encode_events(batch.sortWithinPartitions(PLACE), keep=(PLACE,)), target, epoch_id)

    def _queries(frame: DataFrame) -> list[StreamQuery]:
        return [StreamQuery("event_publisher", frame, _send, output_mode="append")]

    replay(ev, join_path(root, "stage"), "_order_ts", _with_field(EVENT_SCHEMA, PLACE, T.LongType()), _queries,
           join_path(root, "checkpoints"), batches, rows_per_batch)
    return message_text(messages_in_order(spark, target))


def replay_backfill_windows(spark: SparkSession, tables_dir: str, job_dir: str | None = None,
                            batches: int | None = None, rows_per_batch: int | None = None) -> DataFrame:
    """Feed stored events through the 2-second window stream once, in event-time order."""
    root = job_dir or new_job_dir(spark, "replay_backfill_windows")
    ev = read_events(spark, tables_dir).withColumn("event_timestamp", parse_event_time("event_time"))
    ev = ev.filter(F.col("event_timestamp").isNotNull())
    table = KeyedTable(join_path(root, "backfill_windows"), ["window_start", "event_type"])

    def _queries(frame: DataFrame) -> list[StreamQuery]:
        agg = windows.window_event_counts(with_watermark(frame, WATERMARK), WINDOW)
        return [StreamQuery("backfill_windows", agg, table.handler())]

    replay(ev, join_path(root, "stage"), "event_timestamp", _with_field(EVENT_SCHEMA, "event_timestamp"),
           _queries, join_path(root, "checkpoints"), batches, rows_per_batch)
    return table.read(spark)


def _buckets_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.live_counts(decode_messages(read_messages(spark, tables_dir)), "arrival_timestamp", "1 second")


def recent_live_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest 100 one-second buckets of the topic, oldest first, with a clock label."""
    return series.recent_series(_buckets_batch(spark, tables_dir), 100)


def rolling_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals over the last 100 bucket rows, for every bucket row.

    The buckets are stored first, as the totals use them several times and the topic should be decoded once.
    """
    path = join_path(new_job_dir(spark, "rolling_totals"), "buckets")
    _buckets_batch(spark, tables_dir).write.parquet(path)
    return series.rolling_totals(spark.read.parquet(path), 100)
