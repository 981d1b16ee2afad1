"""Session settings and shared storage for jobs.

Jobs that write tables or checkpoints put them under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``), read from the running session.  Each run takes a fresh
sub-folder, so no job ever has to delete anything.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings this library is designed for: adaptive execution re-plans joins and partition
# counts from measured sizes and splits skewed join partitions.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; an error when none is configured."""
    path = None
    try:
        path = spark.sparkContext.getCheckpointDir()
    except Exception:
        # Spark Connect sessions have no SparkContext; fall back to the setting.
        path = None
    path = path or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write need a folder shared by the cluster"
        )
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), "rankfeat", job, uuid.uuid4().hex)
