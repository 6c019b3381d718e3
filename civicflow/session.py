"""Session settings and shared-folder handling.

Jobs that cut lineage or store intermediate tables write under the folder
the cluster names in ``spark.checkpoint.dir``.  Only a local session that
has no such folder gets a fresh one of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]",
    app_name: str = "civicflow",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the settings every job here relies on.

    UTC session time, adaptive query execution with skew handling and
    partition coalescing, Arrow for pandas exchanges and no web UI.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A local session without one gets a new folder; a cluster session
    without one is an error, since a machine-local folder would not be
    visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get(CHECKPOINT_KEY, None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; give the session a shared folder"
        )
    root = tempfile.mkdtemp(prefix="civicflow-ckpt-")
    sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    base = checkpoint_root(spark)
    path = f"{base}/civicflow/{name}/{uuid.uuid4().hex}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def cut_lineage(df):
    """Checkpoint ``df`` into the session's checkpoint folder (see :func:`checkpoint_root`).

    Used as ``df.transform(cut_lineage)``; the data is written and read
    back, so later stages and retries start from it instead of replaying
    the plan that produced it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
