"""Replay stored events as a stream, once, in event-time order and bounded batches.

The rows are range-partitioned by event time into ranges in one job, each
range in its own directory. The queries then run over one range after the
other, oldest first, on the same checkpoints: each run reads exactly one range
as one micro-batch and stops, so a watermark shorter than the gap between ranges
never drops a row of the replay. No file moves once it is written. A stopped replay
goes through the same ranges again; the checkpoints skip the files already read.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.session import join_path
from shoplens.sources.messages import PLACE
from shoplens.streaming.pipeline import StreamQuery, run_queries

RANGE_COLUMN = "replay_range"
TASKS_PER_RANGE = 8
#: Rows in a micro-batch unless the caller says otherwise.
ROWS_PER_BATCH = 1_000_000


def _list_ranges(spark: SparkSession, path: str) -> list[int]:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    found = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(RANGE_COLUMN + "="):
            found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def _exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath))


def replay_batches(ev: DataFrame, batches: int | None, rows_per_batch: int | None) -> int:
    """Number of ranges: given, or enough for ``rows_per_batch`` rows each (one count of the input)."""
    if batches:
        return batches
    return max(1, math.ceil(ev.count() / (rows_per_batch or ROWS_PER_BATCH)))


def stage_ranges(ev: DataFrame, stage_root: str, time_col: str, batches: int) -> str:
    """Write rows into ``batches`` time ranges (one directory each); NULL times go last.

    Each row gets its place in the order of time (``PLACE``), so that no later step has to sort a range anew. Several tasks write each range. A run that finds a complete staging uses it; one that was stopped
    midway is left aside and staged anew in a folder of its own.
    """
    spark, attempt = ev.sparkSession, 0
    while _exists(spark, ranges_path := join_path(stage_root, f"ranges-{attempt}")):
        if _exists(spark, join_path(ranges_path, "_SUCCESS")):
            return ranges_path
        attempt += 1
    (
        ev.repartitionByRange(batches * TASKS_PER_RANGE, F.col(time_col).asc_nulls_last(), F.xxhash64(*ev.columns))
        .withColumn(RANGE_COLUMN, F.floor(F.spark_partition_id() / TASKS_PER_RANGE).cast("int"))
        .sortWithinPartitions(RANGE_COLUMN, F.col(time_col).asc_nulls_last())
        .withColumn(PLACE, F.monotonically_increasing_id())
        .write.mode("errorifexists")
        .option("compression", "zstd")
        .partitionBy(RANGE_COLUMN)
        .parquet(ranges_path)
    )
    return ranges_path


def replay(
    ev: DataFrame,
    stage_root: str,
    time_col: str,
    schema: T.StructType,
    make_queries: Callable[[DataFrame], list[StreamQuery]],
    checkpoint_root: str,
    batches: int | None = None,
    rows_per_batch: int | None = None,
) -> None:
    """Feed ``ev`` through the queries ``make_queries`` builds, one time range per micro-batch."""
    ranges_path = stage_ranges(ev, stage_root, time_col, replay_batches(ev, batches, rows_per_batch))
    for r in _list_ranges(ev.sparkSession, ranges_path):
        # With a plain path Spark would refuse the files of earlier ranges that the checkpoint still names.
        only = join_path(ranges_path, f"{RANGE_COLUMN}={{{r}}}")
        frame = ev.sparkSession.readStream.schema(schema).parquet(only)
        run_queries(ev.sparkSession, make_queries(frame), checkpoint_root)
