"""Bounded time series over a bucket table: the newest buckets and rolling totals.

Rolling totals over the last n bucket rows are differences of running sums:
total(i) = C(i) - C(i - n), where C is the running sum in bucket order. The
running sums are computed per hour block (each block holds at most 3,600
one-second buckets, sorted in its own task) plus the sum of earlier blocks,
taken from a table with one row per hour. C(i - n) comes from an equi-join on
the row index, so no step sorts all buckets in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import format_utc

BLOCK_SECONDS = 3600
SERIES_COLUMNS = ("views", "carts", "purchases")


def recent_series(buckets: DataFrame, n: int = 100, label_pattern: str = "HH:mm:ss") -> DataFrame:
    """The n newest bucket rows, oldest first, with a UTC clock label."""
    newest = buckets.orderBy(F.col("bucket_start").desc()).limit(n)
    return newest.orderBy("bucket_start").select(
        "bucket_start", format_utc(F.col("bucket_start"), label_pattern).alias("label"), *SERIES_COLUMNS
    )


def with_running_sums(buckets: DataFrame, columns=SERIES_COLUMNS, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Add ``idx`` (0-based row number by bucket_start) and inclusive running sums ``cum_<col>``."""
    b = buckets.withColumn("_block", F.floor(F.unix_seconds("bucket_start") / F.lit(block_seconds)))
    per_block = b.groupBy("_block").agg(F.count(F.lit(1)).alias("_bn"), *[F.sum(c).alias(f"_bs_{c}") for c in columns])
    # One row per block of time: its size follows the span of the series, not the data volume.
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    per_block = per_block.select(
        "_block",
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_off"),
        *[F.coalesce(F.sum(f"_bs_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in columns],
    )
    within = Window.partitionBy("_block").orderBy("bucket_start")
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    b = b.join(per_block, "_block")
    return b.select(
        *buckets.columns,
        (F.col("_off") + F.row_number().over(within) - F.lit(1)).alias("idx"),
        *[(F.col(f"_off_{c}") + F.sum(c).over(upto)).alias(f"cum_{c}") for c in columns],
    )


def rolling_totals(buckets: DataFrame, n: int = 100, columns=SERIES_COLUMNS) -> DataFrame:
    """For every bucket row, the sums over it and the n - 1 bucket rows before it."""
    run = with_running_sums(buckets, columns)
    back = run.select(
        (F.col("idx") + F.lit(n)).alias("idx"), *[F.col(f"cum_{c}").alias(f"back_{c}") for c in columns]
    )
    j = run.join(back, "idx", "left")
    return j.select(
        "bucket_start",
        *[
            (F.col(f"cum_{c}") - F.coalesce(F.col(f"back_{c}"), F.lit(0))).cast("long").alias(f"total_{c}")
            for c in columns
        ],
    ).orderBy("bucket_start")


def dashboard_feed(buckets: DataFrame, n: int = 100, label_pattern: str = "HH:mm:ss") -> DataFrame:
    """Every bucket row with its clock label, counts and totals over the last n bucket rows."""
    totals = rolling_totals(buckets, n)
    return (
        buckets.join(totals, "bucket_start")
        .select(
            "bucket_start",
            format_utc(F.col("bucket_start"), label_pattern).alias("label"),
            *SERIES_COLUMNS,
            *[f"total_{c}" for c in SERIES_COLUMNS],
        )
        .orderBy("bucket_start")
    )
