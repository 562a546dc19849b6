"""Session settings the jobs rely on, and the shared scratch folder.

Jobs that cut lineage or persist intermediate tables write below the
session's checkpoint folder (``spark.checkpoint.dir``), which on a cluster is
a shared, fault-tolerant file system.  A folder is chosen here only when a
local-mode session has none, as happens in test runs.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``).

    A local-mode session without one (a single machine, as in tests) gets a
    new temporary folder.  Any other session must name shared storage, since
    executors on other machines read what is written there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage (for example HDFS or an "
                               "object store); jobs persist intermediate tables and checkpoints there")
        configured = tempfile.mkdtemp(prefix="run-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name below the checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def saved(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written below the checkpoint folder and read back: later steps, and retries after lost executors, start there."""
    path = fresh_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
