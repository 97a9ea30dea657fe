"""Restart-safe outputs for streaming aggregations.

An aggregation in ``update`` mode emits, each micro-batch, the new totals
of the keys that changed.  :func:`write_update_log` stores each micro-batch
under its own ``batch_id`` folder, overwriting it if the batch is replayed
after a restart, so a replay never double counts.  :func:`latest_values`
reads the log back as the current table: for every key, the values of the
last batch that changed it.  The log holds changed keys only, so it grows
with the number of updates, not with the input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_update_log(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each micro-batch's updates to ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def latest_values(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The current value of every key in an update log."""
    log = spark.read.parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    latest = log.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return latest.drop("_rn", "batch_id")
