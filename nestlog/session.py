"""Session settings the jobs rely on, and where they keep their outputs."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job expects. Adaptive execution re-plans joins at runtime:
# small sides (bad-file lists, per-subject bounds) become broadcasts only once
# their measured size is under the threshold, and skewed partitions (a shared
# demo profile) are split.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the adaptive-execution settings above on a running session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs cut lineage by writing tables under it, so it must be a folder every
    executor can reach (HDFS, object storage, a shared mount).
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return value.rstrip("/")


def output_root(spark: SparkSession, job: str) -> str:
    """Where a job keeps its tables when the caller names no folder: under
    the session's checkpoint folder.

    On a cluster that folder must be set. A local-mode session (tests, a
    laptop) without one gets a fresh local folder, as nothing else can read
    its outputs anyway.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        value = tempfile.mkdtemp(prefix="nestlog-")
        spark.sparkContext.setCheckpointDir(value)
    return f"{value.rstrip('/')}/nestlog/{job}"
