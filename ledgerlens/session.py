"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "ledgerlens") -> SparkSession:
    """Return a session configured for the report jobs.

    Adaptive execution stays on so that small joins become broadcasts at run
    time, skewed join partitions are split and post-shuffle partitions are
    coalesced.  The UI is off: batch jobs need no web server.
    """
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, if any."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    return root or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session; a local session without one
    gets its own temporary folder (a cluster must name shared storage)."""
    root = checkpoint_root(spark)
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        # A single-machine session has no shared storage to name; its own
        # temporary folder is the only place every task can reach.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlens-"))
        root = checkpoint_root(spark)
    return root


def job_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job run.

    Jobs that write tables, checkpoints or stream state use this, so that
    everything they leave lies on storage every executor can reach.  The
    cluster names the folder in ``spark.checkpoint.dir``; a session without
    one is a configuration error rather than a cue to use local disk.
    """
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
