"""Session helpers: a shared work folder and a session builder for the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and stream checkpoints.

    It is the folder the cluster names in ``spark.checkpoint.dir``, else the one
    given to ``SparkContext.setCheckpointDir``. On a local master with neither, a
    fresh temporary folder is chosen and set, so that small runs and tests work; on
    a cluster one of them is required, because a machine-local folder is not visible
    to every executor.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    chosen = spark.sparkContext.getCheckpointDir()
    if chosen:
        return chosen
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by all executors"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="dailyseries-"))
    return spark.sparkContext.getCheckpointDir()


def new_work_path(spark: SparkSession, name: str) -> str:
    """A path under :func:`work_dir` that no earlier run has used."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex}")


def build_session(app_name: str = "dailyseries", master: str | None = None) -> SparkSession:
    """A session configured for the jobs: adaptive execution with skew handling.

    Adaptive execution coalesces small shuffle partitions, splits skewed join
    partitions (a market index may hold a large share of all quote rows) and
    turns a join into a broadcast only when the measured side is small.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
