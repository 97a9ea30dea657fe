"""Spark session settings and shared storage locations used by the jobs."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  Adaptive execution re-plans joins at run
# time and splits skewed join partitions (a null or placeholder household id
# can hold a large share of all rows); timestamps are wall-clock field times.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffle partitions are coalesced to about this size after each stage,
    # so the configured partition count only needs to be large enough.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Parquet scans read splits of this size: fewer, fuller tasks on wide tables.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Streaming state (seen households, deduplication keys) lives off-heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(app_name: str = "surveyqa", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Checkpoints, streaming progress and job outputs that have no explicit
    path go below it, because it is the one location every executor can
    reach.  The setting must come from the cluster configuration; only a
    session that runs on one machine gets a temporary folder without it.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        path = tempfile.mkdtemp(prefix="surveyqa-shared-")
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused output folder for one run of ``job``."""
    return f"{shared_dir(spark)}/surveyqa-runs/{job}-{uuid.uuid4().hex}"
