"""Tumbling event-time windows, shared by batch and streaming input.

Windows are half-open and aligned to the epoch. Every operator takes a frame
with a timestamp column and works unchanged on a batch or a streaming frame;
on a stream, add the watermark first (see ``shoplens.streaming.pipeline``).
Exact distinct counts are not supported on streams, so there the distinct
users of a small window are the size of their set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import format_utc, money_mean, money_sum, top_category
from shoplens.operators.transforms import filter_has_category
from shoplens.operators.reports import funnel_counts
from shoplens.schema import PURCHASE, VIEW

ROW_KEY_PATTERN = "yyyyMMdd_HHmmss"


def _bounds() -> list:
    return [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]


def window_event_counts(ev: DataFrame, size: str = "2 seconds", time_col: str = "event_timestamp") -> DataFrame:
    """Rows, summed and mean price per window and event type."""
    g = ev.groupBy(F.window(time_col, size).alias("window"), "event_type").agg(
        F.count(F.lit(1)).alias("event_count"),
        money_sum("price").alias("total_value"),
        money_mean("price").alias("avg_price"),
    )
    return g.select(*_bounds(), "event_type", "event_count", "total_value", "avg_price")


def window_brand_metrics(ev: DataFrame, size: str = "2 seconds", time_col: str = "event_timestamp") -> DataFrame:
    """Activity per window, brand and event type; revenue sums the price of every type."""
    users = F.size(F.collect_set("user_id")) if ev.isStreaming else F.count_distinct("user_id")
    g = ev.groupBy(F.window(time_col, size).alias("window"), "brand", "event_type").agg(
        F.count(F.lit(1)).alias("event_count"),
        money_sum("price").alias("revenue"),
        money_mean("price").alias("avg_price"),
        F.count("user_id").alias("unique_interactions"),
        users.cast("long").alias("unique_users"),
    )
    return g.select(
        *_bounds(), "brand", "event_type", "event_count", "revenue", "avg_price", "unique_interactions", "unique_users"
    )


def window_category_metrics(
    ev: DataFrame, size: str = "2 seconds", time_col: str = "event_timestamp"
) -> DataFrame:
    """Activity, views and purchases per window and top-level category; blanks excluded."""
    g = (
        filter_has_category(ev)
        .groupBy(F.window(time_col, size).alias("window"), top_category("category_code").alias("top_category"))
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.count_if(F.col("event_type") == F.lit(VIEW)).alias("views"),
            F.count_if(F.col("event_type") == F.lit(PURCHASE)).alias("purchase_count"),
        )
    )
    return g.select(*_bounds(), "top_category", "event_count", "views", "purchase_count")


def event_counts_table(ev: DataFrame, size: str = "2 seconds", time_col: str = "event_timestamp") -> DataFrame:
    """One wide serving row per window, keyed by its UTC start as ``yyyyMMdd_HHmmss``."""
    g = ev.groupBy(F.window(time_col, size).alias("window")).agg(
        *funnel_counts(), money_sum("price").alias("total_value")
    )
    return g.select(
        format_utc(F.col("window.start"), ROW_KEY_PATTERN).alias("row_key"),
        "views",
        "carts",
        "purchases",
        "total_value",
    )


def window_brand_users_approx(
    ev: DataFrame, size: str = "1 hour", time_col: str = "event_timestamp", lg_k: int = 14
) -> DataFrame:
    """Rows and sketch-estimated distinct users per window and brand.

    A DataSketches HLL buffer starts as a short exact list and grows to a fixed
    size, so a large window never holds its users in a set.
    """
    g = ev.groupBy(F.window(time_col, size).alias("window"), "brand").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "user_id"), lg_k)).alias("approx_users"),
    )
    return g.select(*_bounds(), "brand", "event_count", F.coalesce("approx_users", F.lit(0)).cast("long").alias("approx_users"))


def window_brand_funnel(ev: DataFrame, size: str = "1 hour", time_col: str = "event_timestamp") -> DataFrame:
    """Brand funnel per window: views, carts, purchases, purchase revenue and view-to-purchase rate."""
    from shoplens.functions import safe_rate

    purchase_price = F.when(F.col("event_type") == F.lit(PURCHASE), F.col("price"))
    g = ev.groupBy(F.window(time_col, size).alias("window"), "brand").agg(
        *funnel_counts(), F.coalesce(money_sum(purchase_price), F.lit(0.0)).alias("revenue")
    )
    return g.select(
        *_bounds(), "brand", "views", "carts", "purchases", "revenue",
        safe_rate("purchases", "views").alias("view_to_purchase_rate"),
    )


def running_totals(messages: DataFrame) -> DataFrame:
    """Counts since the start: all rows, views, carts and purchases (a global aggregate)."""
    return messages.agg(F.count(F.lit(1)).alias("total_events"), *funnel_counts())


def live_counts(messages: DataFrame, time_col: str = "arrival_timestamp", size: str = "1 second") -> DataFrame:
    """View, cart and purchase counts per aligned bucket of ``time_col``; other types count nowhere."""
    g = messages.groupBy(F.window(time_col, size).alias("window")).agg(*funnel_counts())
    return g.select(F.col("window.start").alias("bucket_start"), "views", "carts", "purchases")


# DuckDB statements stating what the window queries return, over a view named shop_events.
# The event time reads only as date, time, one space and a zone name, on a real calendar date.
_TIMED_SQL = """
WITH t AS (
  SELECT *, CASE
    WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [A-Za-z][A-Za-z0-9/_+-]*')
     AND strftime(try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = substr(event_time, 1, 19)
    THEN epoch(try_strptime(event_time, '%Y-%m-%d %H:%M:%S %Z')) END AS es
  FROM shop_events),
w AS (SELECT *, floor(es / {size}) * {size} AS ws FROM t WHERE es IS NOT NULL)
"""
_MONEY_SUM = "CAST(sum(CASE WHEN NOT isnan(price) THEN CAST(price AS DECIMAL(18,2)) END) AS DOUBLE)"
_MONEY_MEAN = _MONEY_SUM + " / nullif(count(CASE WHEN NOT isnan(price) THEN price END), 0)"


def _event_counts_sql(size: int) -> str:
    return _TIMED_SQL.replace("{size}", str(size)) + f"""
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + {size}) AS window_end, event_type,
       count(*) AS event_count, {_MONEY_SUM} AS total_value, {_MONEY_MEAN} AS avg_price
FROM w GROUP BY ws, event_type
"""


WINDOW_EVENT_COUNTS_SQL = _event_counts_sql(2)
HOURLY_EVENT_COUNTS_SQL = _event_counts_sql(3600)

WINDOW_BRAND_METRICS_SQL = _TIMED_SQL.replace("{size}", "2") + f"""
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 2) AS window_end, brand, event_type,
       count(*) AS event_count, {_MONEY_SUM} AS revenue, {_MONEY_MEAN} AS avg_price,
       count(user_id) AS unique_interactions, count(DISTINCT user_id) AS unique_users
FROM w GROUP BY ws, brand, event_type
"""

WINDOW_CATEGORY_METRICS_SQL = _TIMED_SQL.replace("{size}", "2") + """
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 2) AS window_end,
       split_part(category_code, '.', 1) AS top_category, count(*) AS event_count,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count
FROM w WHERE category_code IS NOT NULL AND category_code <> '' GROUP BY ws, 3
"""

EVENT_COUNTS_TABLE_SQL = _TIMED_SQL.replace("{size}", "2") + f"""
SELECT strftime(to_timestamp(ws), '%Y%m%d_%H%M%S') AS row_key,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'cart') AS carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       {_MONEY_SUM} AS total_value
FROM w GROUP BY ws
"""

HOURLY_BRAND_FUNNEL_SQL = _TIMED_SQL.replace("{size}", "3600") + f"""
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 3600) AS window_end, brand,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'cart') AS carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       coalesce(CAST(sum(CASE WHEN event_type = 'purchase' AND NOT isnan(price) THEN CAST(price AS DECIMAL(18,2)) END) AS DOUBLE), 0.0) AS revenue,
       CASE WHEN count(*) FILTER (WHERE event_type = 'view') = 0 THEN NULL
            ELSE ((20000 * count(*) FILTER (WHERE event_type = 'purchase') + count(*) FILTER (WHERE event_type = 'view'))
                  // (2 * count(*) FILTER (WHERE event_type = 'view'))) / 100.0 END AS view_to_purchase_rate
FROM w GROUP BY ws, brand
"""
