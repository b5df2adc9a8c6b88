"""Session set-up and the shared folder jobs write their tables under."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "shoplens", master: str | None = None, **conf) -> SparkSession:
    """Return a session with UTC time, ANSI SQL and adaptive execution on.

    Extra keyword arguments are Spark settings, with dots written as
    underscores only where a plain name is needed, e.g.
    ``build_session(**{"spark.sql.shuffle.partitions": "8"})``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach. Only a
    local-mode session without the setting gets a fresh folder of its own,
    which is then registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "so that tables and stream checkpoints survive lost executors"
        )
    root = tempfile.mkdtemp(prefix="shoplens-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_job_dir(spark: SparkSession, job: str) -> str:
    """Return a folder for one run of ``job`` under the checkpoint root."""
    root = checkpoint_root(spark)
    return join_path(root, "jobs", f"{job}-{uuid.uuid4().hex[:12]}")


def join_path(base: str, *parts: str) -> str:
    """Join path parts, keeping any URI scheme of ``base``."""
    return "/".join([base.rstrip("/")] + [p.strip("/") for p in parts])


__all__ = ["build_session", "checkpoint_root", "new_job_dir", "join_path"]
