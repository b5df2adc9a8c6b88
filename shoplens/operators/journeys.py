"""What users do over time: from viewing to buying, and from one week to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import safe_rate
from shoplens.schema import PURCHASE, VIEW

_DAY = 86400


def view_to_purchase_time(ev: DataFrame, time_col: str = "event_timestamp") -> DataFrame:
    """Seconds from a product's last view in the session to its purchase: mean and median per brand of the purchase.

    A purchase without session, product or time has no view; it counts among the brand's purchases all the same. Such
    rows keep out of the window, where they would meet in one task.
    """
    rows = ev.select("brand", "event_type", "user_session", "product_id", F.unix_seconds(time_col).alias("t"))
    traceable = F.col("user_session").isNotNull() & F.col("product_id").isNotNull() & F.col("t").isNotNull()
    # A range frame takes in the views of the same second, in whatever order they are stored.
    so_far = Window.partitionBy("user_session", "product_id").orderBy("t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    viewed = F.max(F.when(F.col("event_type") == VIEW, F.col("t"))).over(so_far)
    traced = rows.where(traceable & F.col("event_type").isin(VIEW, PURCHASE)).withColumn("seconds", F.col("t") - viewed)
    others = rows.where(~traceable).withColumn("seconds", F.lit(None).cast("long"))
    purchases = traced.union(others).where(F.col("event_type") == PURCHASE)
    # The median keeps one count for each distinct number of seconds, which the length of a session bounds.
    return purchases.groupBy("brand").agg(
        F.count("*").alias("purchases"),
        F.count("seconds").alias("matched_purchases"),
        F.avg("seconds").alias("avg_seconds"),
        F.median("seconds").alias("median_seconds"),
    )


def _week(ts) -> Column:
    """Number of the week, from Monday 00:00 UTC; week 0 starts on 1969-12-29."""
    return F.floor((F.unix_seconds(ts) + F.lit(3 * _DAY)) / F.lit(7 * _DAY)).cast("int")


def cohort_retention(ev: DataFrame, time_col: str = "event_timestamp") -> DataFrame:
    """Users grouped by the week of their first event, and how many of them are active in each week since.

    Events without a user or a readable time are left out. Events shrink to one row per user and week before
    anything else, so a user with many events costs no more than others.
    """
    active = ev.where(F.col("user_id").isNotNull() & F.col(time_col).isNotNull()).select("user_id", _week(time_col).alias("week")).distinct()
    joined = active.withColumn("cohort", F.min("week").over(Window.partitionBy("user_id")))
    weekly = joined.groupBy("cohort", "week").agg(F.count("*").alias("active_users"))
    # One row per pair of weeks is left here. All of a cohort is active in its own week.
    size = F.max(F.when(F.col("week") == F.col("cohort"), F.col("active_users"))).over(Window.partitionBy("cohort"))
    return weekly.withColumn("cohort_size", size).select(
        F.date_add(F.lit("1969-12-29").cast("date"), F.col("cohort") * 7).alias("cohort_week"),
        (F.col("week") - F.col("cohort")).alias("week_number"),
        "cohort_size",
        "active_users",
        safe_rate("active_users", "cohort_size").alias("retention_pct"),
    )


VIEW_TO_PURCHASE_TIME_SQL = """
WITH e AS (
  SELECT row_number() OVER () AS id, brand, event_type, user_session, product_id,
         epoch(try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC'))::BIGINT AS t
  FROM shop_events
), matched AS (
  SELECT p.id, any_value(p.brand) AS brand, min(p.t - v.t) AS seconds
  FROM e p LEFT JOIN e v
    ON v.event_type = 'view' AND v.user_session = p.user_session AND v.product_id = p.product_id AND v.t <= p.t
  WHERE p.event_type = 'purchase'
  GROUP BY p.id
)
SELECT brand, count(*), count(seconds), avg(seconds), median(seconds) FROM matched GROUP BY brand
"""

COHORT_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT user_id, date_trunc('week', try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC'))::DATE AS week
  FROM shop_events
  WHERE user_id IS NOT NULL AND try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') IS NOT NULL
), cohorts AS (
  SELECT user_id, min(week) AS cohort FROM active GROUP BY user_id
), sizes AS (
  SELECT cohort, count(*) AS size FROM cohorts GROUP BY cohort
)
SELECT cohort, (week - cohort) // 7, any_value(size), count(*), floor(10000 * count(*) / any_value(size) + 0.5) / 100
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort)
GROUP BY cohort, week
"""
