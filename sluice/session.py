"""Session-level helpers: the shared work folder and per-run output folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the folder all executors share for checkpoints and written tables.

    The folder comes from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). On a cluster it must be set, because a machine-local folder is
    not visible to other executors. In local mode, where every executor is a
    thread of one JVM, a fresh temporary folder is set when none is configured.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="sluice-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under :func:`shared_dir` for one run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
