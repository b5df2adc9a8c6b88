"""Append-only epoch folders: each micro-batch write goes to a new attempt folder.

Layout: ``<base>/segment=S/epoch=E/attempt=A``. A replayed epoch writes a new
attempt instead of replacing the old one, so nothing is ever deleted; a
reader takes, per epoch, the newest attempt whose write committed (it holds
the ``_SUCCESS`` marker). Segments group epochs so that a reader lists only
the segments it needs.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from shoplens.session import join_path


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    jpath, fs = _fs(spark, path)
    return bool(fs.exists(jpath))


def _children(spark: SparkSession, path: str, prefix: str) -> list[str]:
    jpath, fs = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()]
    return sorted(n for n in names if n.startswith(prefix))


def attempt_path(base: str, segment: int, epoch: int) -> str:
    """A new, unique folder for one write of ``epoch``; attempt names sort by time."""
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    return join_path(base, f"segment={segment:08d}", f"epoch={epoch:012d}", f"attempt={attempt}")


def write_epoch(df: DataFrame, base: str, segment: int, epoch: int, partition_by: tuple[str, ...] = (), compression: str = "snappy") -> str:
    """Write one epoch's rows to a new attempt folder, with a folder for each value of ``partition_by``, and return it."""
    path = attempt_path(base, segment, epoch)
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path, compression=compression)
    return path


def committed_epochs(spark: SparkSession, base: str, first_segment: int = 0) -> dict[int, str]:
    """Newest committed attempt folder per epoch, from segment ``first_segment`` on."""
    out = {}
    for seg in _children(spark, base, "segment="):
        if int(seg.split("=", 1)[1]) < first_segment:
            continue
        seg_path = join_path(base, seg)
        for ep in _children(spark, seg_path, "epoch="):
            ep_path = join_path(seg_path, ep)
            attempts = [a for a in _children(spark, ep_path, "attempt=") if exists(spark, join_path(ep_path, a, "_SUCCESS"))]
            if attempts:
                out[int(ep.split("=", 1)[1])] = join_path(ep_path, attempts[-1])
    return out


def read_epochs(spark: SparkSession, base: str, first_segment: int = 0, after: int | None = None) -> DataFrame | None:
    """Rows of the newest committed attempt of every epoch (after ``after``), with an ``epoch`` column."""
    from pyspark.sql import functions as F

    chosen = committed_epochs(spark, base, first_segment)
    paths = [p for e, p in sorted(chosen.items()) if after is None or e > after]
    if not paths:
        return None
    df = spark.read.option("basePath", base).parquet(*paths)
    return df.drop("segment", "attempt").withColumn("epoch", F.col("epoch").cast("long"))
