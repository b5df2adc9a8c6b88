"""Running checkpointed streaming queries.

Every query gets a stable name and its own checkpoint folder under a job
root, so a restart resumes where it stopped without losing or re-counting
input. ``run_queries`` starts them together and waits for all; a failure of
any one stops the others and is raised.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import join_path


def with_watermark(sdf: DataFrame, delay: str = "10 seconds", time_col: str = "event_timestamp") -> DataFrame:
    """Bound the state of windowed aggregates; rows for windows already closed are dropped."""
    return sdf.withWatermark(time_col, delay)


def timed_events(sdf: DataFrame, time_col: str = "event_timestamp") -> DataFrame:
    """Rows with a readable event time."""
    return sdf.filter(F.col(time_col).isNotNull())


@dataclass
class StreamQuery:
    """One streaming query: a name, the frame it runs and the batch writer it feeds."""

    name: str
    frame: DataFrame
    handler: Callable[[DataFrame, int], None] | None = None
    output_mode: str = "update"
    sink_format: str | None = None
    sink_path: str | None = None


SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def state_partitions(spark: SparkSession) -> int:
    """Default number of state partitions: the cluster's task slots."""
    return max(1, spark.sparkContext.defaultParallelism)


def start_query(q: StreamQuery, checkpoint_root: str, trigger: dict | None = None, partitions: int | None = None):
    """Start one query with its stable name and checkpoint.

    Stateful operators keep as many state partitions as there are shuffle
    partitions when the query first starts (the checkpoint records the
    number), and adaptive execution does not coalesce them, so the count is
    set for the start of this query only, from ``partitions`` or the cluster's
    task slots. State lives in RocksDB rather than on the executor heap, unless the
    session names another store.
    """
    spark = q.frame.sparkSession
    parts = partitions or state_partitions(spark)
    w = (
        q.frame.writeStream.queryName(q.name)
        .outputMode(q.output_mode)
        .option("checkpointLocation", join_path(checkpoint_root, q.name))
    )
    w = w.trigger(**(trigger or {"availableNow": True}))
    if q.handler is not None:
        w = w.foreachBatch(q.handler)
    elif q.sink_format == "console":
        w = w.format("console").option("truncate", "false")
    else:
        w = w.format(q.sink_format or "parquet").option("path", q.sink_path)
    previous, store = spark.conf.get(SHUFFLE_PARTITIONS), spark.conf.get(STATE_STORE, None)
    spark.conf.set(SHUFFLE_PARTITIONS, str(parts))
    spark.conf.set(STATE_STORE, store or ROCKSDB)
    try:
        return w.start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, previous)
        if store is None:
            spark.conf.unset(STATE_STORE)


def run_queries(spark: SparkSession, queries: list[StreamQuery], checkpoint_root: str, trigger: dict | None = None) -> None:
    """Run queries concurrently until their input is consumed; raise the first failure."""
    started = []
    try:
        for q in queries:
            started.append(start_query(q, checkpoint_root, trigger))
        running = list(started)
        while running:
            for s in list(running):
                if not s.isActive:
                    if s.exception() is not None:
                        raise RuntimeError(f"streaming query {s.name} failed: {s.exception()}")
                    running.remove(s)
            if running:
                running[0].awaitTermination(0.5)
    finally:
        for s in started:
            if s.isActive:
                s.stop()
