"""Duplicate alerts: flag each arriving form whose household id was already received.

Every micro-batch is handled as a batch query.  Its first form per household is
found by an aggregation and compared with the stored first arrivals of earlier
batches; new households are added to these, and every other form of the batch
becomes an alert.  A household id that holds a large share of the forms is
aggregated before any shuffle and spread over several tasks when alerts are
made.  Both tables are written per batch id: a batch repeated after a restart
replaces its own folder and ignores what it had stored before, so every alert
is written once.  Forms without a household id raise no alert.

First arrivals are kept in segments.  After every ``fan_in`` batches their
segments are merged into one, after every ``fan_in`` merged ones these again,
and so on, so that a batch reads a number of segments that grows only with the
logarithm of the batches before it.  Which segments these are follows from the
batch id alone.  Their files hold a Bloom filter of the household ids: a small
batch looks its ids up by value and skips the files that lack them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from surveyqa.operators.skew import heavy_from_counts, salted_join

ALERT_COLUMNS = ("row_id", "household_id", "submitted_at", "first_row_id")
_FIRST_SCHEMA = "household_id string, first_row_id long, is_new boolean"
# Batches of at most this many households look them up by value; larger ones join all stored ids.
LOOKUP_HOUSEHOLDS = 1000


def segments(batches: int, fan_in: int) -> list[tuple[int, int]]:
    """``(level, end)`` of the segments that together hold the first ``batches`` batches.

    A segment of a level covers ``fan_in ** level`` batches, up to but without ``end``.
    """
    found, end, level = [], batches, 0
    while end:
        size = fan_in**level
        for _ in range(end // size % fan_in):
            found.append((level, end))
            end -= size
        level += 1
    return found


class FirstArrivals:
    """The stored first form of every household, below ``path``."""

    def __init__(self, spark: SparkSession, path: str, fan_in: int = 8):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self.spark, self.path, self.fan_in = spark, path, fan_in

    def folder(self, level: int, end: int) -> str:
        return f"{self.path}/level={level}/end={end}"

    def _read(self, parts: list[tuple[int, int]]) -> DataFrame:
        stored = self.spark.read.schema(_FIRST_SCHEMA).parquet(*[self.folder(*p) for p in parts])
        return stored.where("is_new")

    def _write(self, firsts: DataFrame, level: int, end: int) -> None:
        firsts.write.mode("overwrite").option("parquet.bloom.filter.enabled#household_id", "true").option(
            "parquet.bloom.filter.adaptive.enabled", "true").parquet(self.folder(level, end))

    def known(self, forms: DataFrame, batch_id: int) -> DataFrame | None:
        """Households stored before this batch: those in ``forms`` if they are few, else all."""
        if not batch_id:
            return None
        stored = self._read(segments(batch_id, self.fan_in)).select("household_id", "first_row_id")
        ids = forms.select("household_id")
        # The first forms mostly tell; only a long batch that begins with few households is read in full.
        some = ids.take(10 * LOOKUP_HOUSEHOLDS)
        if len(some) == 10 * LOOKUP_HOUSEHOLDS and len(set(some)) <= LOOKUP_HOUSEHOLDS:
            some = ids.distinct().limit(LOOKUP_HOUSEHOLDS + 1).collect()
        found = {r["household_id"] for r in some}
        if len(found) > LOOKUP_HOUSEHOLDS:
            return stored
        return stored.where(F.col("household_id").isin(list(found)))

    def add(self, firsts: DataFrame, batch_id: int) -> DataFrame:
        """Store a batch's households; returns them read back."""
        self._write(firsts, 0, batch_id + 1)
        return self.spark.read.schema(f"{_FIRST_SCHEMA}, forms long").parquet(self.folder(0, batch_id + 1))

    def merge(self, batch_id: int) -> None:
        """Merge the segments that this batch completes, sorted by household."""
        end, level = batch_id + 1, 1
        while end % self.fan_in**level == 0:
            size = self.fan_in ** (level - 1)
            parts = [(level - 1, end - i * size) for i in range(self.fan_in)]
            merged = self._read(parts).repartitionByRange("household_id").sortWithinPartitions("household_id")
            self._write(merged, level, end)
            level += 1


def first_arrivals(forms: DataFrame, known: DataFrame | None) -> DataFrame:
    """The first form ever received of every household in ``forms``.

    ``known`` holds ``household_id, first_row_id`` of households seen before;
    ``is_new`` marks those it lacks; ``forms`` counts the household's rows in ``forms``.
    """
    here = forms.groupBy("household_id").agg(
        F.min(F.struct("submitted_at", "row_id")).alias("_first"), F.count(F.lit(1)).alias("forms"))
    if known is None:
        return here.select(
            "household_id", F.col("_first.row_id").alias("first_row_id"), F.lit(True).alias("is_new"), "forms")
    # Inner join first: the batch's few households can be broadcast to the many stored ones.
    seen = known.join(here.select("household_id"), "household_id").withColumnRenamed("first_row_id", "_seen")
    return here.join(seen, "household_id", "left").select(
        "household_id", F.coalesce("_seen", "_first.row_id").alias("first_row_id"), F.col("_seen").isNull().alias("is_new"), "forms")


def duplicate_alerts(forms: DataFrame, firsts: DataFrame) -> DataFrame:
    """All forms but the first of their household, with that first form's row id.

    ``firsts`` comes from :func:`first_arrivals` of the same forms.  A new
    household with a single form has no alert and is left out of the join.
    """
    heavy = heavy_from_counts(firsts, "household_id", "forms")
    repeated = firsts.where("NOT is_new OR forms > 1").select(F.col("household_id").alias("_key"), "first_row_id")
    return salted_join(forms, repeated, "household_id", "_key", "inner", null_safe=False, heavy=heavy).where(
        F.col("row_id") != F.col("first_row_id")).select(*ALERT_COLUMNS)


def start_duplicate_alerts(
    stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True, fan_in: int = 8
) -> StreamingQuery:
    """Write alerts and first arrivals below ``out_dir``, progress to ``checkpoint_dir``.

    ``fan_in`` is the number of segments merged into one; a restart must keep it.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        stored = FirstArrivals(batch.sparkSession, f"{out_dir}/first_arrivals", fan_in)
        forms = batch.where(F.col("household_id").isNotNull()).select("row_id", "household_id", "submitted_at")
        firsts = stored.add(first_arrivals(forms, stored.known(forms, batch_id)), batch_id)
        duplicate_alerts(forms, firsts).write.mode("overwrite").parquet(f"{out_dir}/alerts/batch_id={batch_id}")
        stored.merge(batch_id)

    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every alert raised so far."""
    return spark.read.parquet(f"{out_dir}/alerts").select(*ALERT_COLUMNS)
