"""Shards chosen by descending a weighted hash tree: region, rack, shard.

At each level a document draws an arrival time for every branch, exponential
with the branch's weight, and follows the first to arrive.  A branch therefore
gets documents in proportion to its weight, and changing one weight only moves
documents into or out of that branch.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveyqa.llm.workers import free_name, read_documents, save

SLOT_BLOCKS = 4096  # a shard's rows are numbered in so many independent blocks


@dataclass(frozen=True)
class Shard:
    region: int
    rack: int
    number: int
    weight: float = 1.0


def even_tree(shards: int, racks: int = 2, shards_per_rack: int = 2) -> list[Shard]:
    """``shards`` equal shards that fill one region after another.

    A shard that opens a new region takes documents only into itself.  One that
    joins a region raises this region's weight: documents come to the region as
    a whole, and its own documents are dealt again between its racks.
    """
    per_region = racks * shards_per_rack
    return [Shard(n // per_region, n // shards_per_rack % racks, n) for n in range(shards)]


def _first_arrival(key: Column, level: str, branches: dict[int, float]) -> Column:
    """The branch whose exponential arrival time for ``key`` is the earliest."""
    def arrival(branch: int, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{level}/{branch}")), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.ln(uniform) / F.lit(float(weight))).alias("time"), F.lit(branch).alias("branch"))

    times = [arrival(branch, weight) for branch, weight in branches.items() if weight > 0]
    if not times:
        raise ValueError(f"no branch with a positive weight under {level}")
    return (F.least(*times) if len(times) > 1 else times[0])["branch"]


def with_shard(rows: DataFrame, key: str, tree: Sequence[Shard], name: str = "shard") -> DataFrame:
    """Add the shard of every row; only ``key`` and the tree decide.

    Rows with equal keys share a shard, and so do all rows with a null key.
    """
    def weigh(shards: Sequence[Shard], level: str) -> dict[int, float]:
        sums: dict[int, float] = {}
        for shard in shards:
            branch = getattr(shard, level)
            sums[branch] = sums.get(branch, 0.0) + shard.weight
        return sums

    def descend(shards: Sequence[Shard], levels: Sequence[str], path: str) -> Column:
        level, *deeper = levels
        branches = {b: w for b, w in weigh(shards, level).items() if w > 0}
        found = _first_arrival(F.col(key), path, branches)
        if not deeper:
            return found
        choice = None
        for branch in branches:
            below = descend([s for s in shards if getattr(s, level) == branch], deeper, f"{path}/{branch}")
            hit = found == branch
            choice = F.when(hit, below) if choice is None else choice.when(hit, below)
        return choice

    return rows.withColumn(name, descend(tree, ("region", "rack", "number"), "root"))


def with_slots(rows: DataFrame, key: str, shard: str = "shard", name: str = "slot") -> DataFrame:
    """Number the rows of every shard from 0 without gaps.

    Rows are numbered inside hash blocks, and each block starts where the
    blocks before it end, so no task sorts a whole shard.  ``rows`` should be a
    saved table: it is read twice.
    """
    everything = F.xxhash64(*[F.col(c) for c in rows.columns])
    block, place, start = (free_name(rows, c) for c in ("block", "place", "start"))
    blocked = rows.withColumn(block, F.pmod(everything, F.lit(SLOT_BLOCKS)))
    counts = blocked.groupBy(shard, block).agg(F.count("*").alias("n"))
    before = Window.partitionBy(shard).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(shard, block, F.coalesce(F.sum("n").over(before), F.lit(0)).alias(start))
    inside = Window.partitionBy(shard, block).orderBy(*[F.col(c) for c in dict.fromkeys((key, *rows.columns))])
    numbered = blocked.withColumn(place, F.row_number().over(inside) - 1)
    return numbered.join(starts, [shard, block]).select(
        *rows.columns, (F.col(start) + F.col(place)).cast("long").alias(name))


def sharded_documents(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """Shard and slot of every document, and its shard if there were one more.

    The document id decides.  ``size`` is the text's UTF-8 length plus one; a
    null text has size 1 and the checksum of an empty text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read_documents(spark, tables_dir).select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    rows = with_shard(with_shard(rows, "doc_id", even_tree(shards)), "doc_id", even_tree(shards + 1), "grown_shard")
    return with_slots(save(rows, "sharded-documents"), "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
