"""Session settings every job relies on, and where jobs keep their tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the engine's semantics depend on: UTC day and month buckets, and
# "later key wins" when two record keys collide after '$' removal.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}

# Settings that help at scale and are safe to set at run time.
TUNING_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
    # Event rows take a third less room than with Spark's default, and no longer to write.
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.optimizer.dynamicPartitionPruning.enabled": "true",
    # A task that copies day partitions sorts all that it reads, and rows take many times their size in files.
    "spark.sql.files.maxPartitionBytes": "32m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the engine needs to a session it did not create."""
    for key, value in {**REQUIRED_CONF, **TUNING_CONF}.items():
        spark.conf.set(key, value)
    return spark


def _checkpoint_root(spark: SparkSession) -> str | None:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for the tables one job run writes.

    Tables live under the cluster's shared checkpoint folder
    (``spark.checkpoint.dir``), so every executor sees them and they survive the
    loss of any one machine.  Only a local session without that setting gets a
    private folder of its own; a cluster session without it is refused, since a
    machine-local folder is not visible to the other executors.
    """
    root = _checkpoint_root(spark)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running table jobs")
        root = tempfile.mkdtemp(prefix="shoal-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    return f"{root.rstrip('/')}/shoal/{name}-{uuid.uuid4().hex[:12]}"
