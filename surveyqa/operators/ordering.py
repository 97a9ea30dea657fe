"""Row positions without funnelling a group, or the whole table, into one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY o)`` sorts each group
in a single task, so a group holding a third of the table becomes one huge
task.  The helpers here compute the same positions in pieces of bounded size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveyqa.session import shared_dir

# Rows of a group are cut into blocks of consecutive order values; one block
# holds at most this many distinct order values, so no task sorts more.
DEFAULT_BLOCK = 1 << 20


def positions_in_groups(
    df: DataFrame,
    groups: Sequence[str],
    order: str = "row_id",
    block: int = DEFAULT_BLOCK,
    position: str = "position",
    group_size: str | None = None,
) -> DataFrame:
    """Add the 0-based position of each row within its group, by ``order``.

    ``order`` must be a unique integer column.  Each group is split into
    blocks of ``order div block``; rows are numbered inside a block (at most
    ``block`` rows per window partition), and each block's offset is a
    running sum over the per-block counts, which is a small table.  The
    result equals ``row_number() - 1`` over the whole group.  With
    ``group_size`` the group's row count is added too.
    """
    gcols = list(groups)
    blk = F.expr(f"`{order}` div {int(block)}")
    with_blk = df.withColumn("_blk", blk)
    counts = with_blk.groupBy(*gcols, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*gcols).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(running), F.lit(0)))
    if group_size:
        offsets = offsets.withColumn(group_size, F.sum("_n").over(Window.partitionBy(*gcols)))
    # Rename the small side's keys so the self-join is unambiguous.
    offsets = offsets.select(
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(gcols)],
        F.col("_blk").alias("_oblk"),
        "_off",
        *([group_size] if group_size else []),
    )
    local = F.row_number().over(Window.partitionBy(*gcols, "_blk").orderBy(order)) - 1
    numbered = with_blk.withColumn("_local", local)
    cond = [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(gcols)]
    cond.append(F.col("_blk") == F.col("_oblk"))
    joined = numbered.join(offsets, cond, "inner")
    extra = [F.col(group_size)] if group_size else []
    return joined.select(
        *[F.col(c) for c in df.columns], (F.col("_off") + F.col("_local")).alias(position), *extra
    )


def around_first_rows(df: DataFrame, n: int, key: str, order: str = "row_id", drawn: int = 1000) -> DataFrame:
    """Rows of ``df`` that include the first ``n`` by ``key`` (nulls last), then ``order``, and few more.

    About ``drawn`` rows, chosen by hash, split the table into ranges.  The rows
    up to each of some of them are counted exactly, and the search goes on below
    the first one that has ``n`` rows before it.  Every turn reads two columns
    and leaves a small fraction of the rows; nothing is sorted or shuffled.
    """
    place = F.struct(F.col(key).isNull().alias("missing"), F.col(key).alias("key"), F.col(order).alias("order"))
    rows, total = df, df.count()
    while total > 4 * n:
        rate = F.lit(int(2.0**40 * min(1.0, drawn / total)))
        chosen = F.shiftrightunsigned(F.xxhash64(order), 24) < rate
        splits = rows.where(chosen).select(place.alias("place")).distinct().orderBy("place").collect()
        ends = [splits[(1 << i) - 1].place for i in range(len(splits).bit_length())]
        types = dict(df.dtypes)
        bounds = [F.struct(F.lit(e.missing), F.lit(e.key).cast(types[key]), F.lit(e.order).cast(types[order])) for e in ends]
        counts = rows.agg(*[F.count_if(place <= bound) for bound in bounds]).first() if bounds else []
        enough = next((i for i, count in enumerate(counts) if count >= n), None)
        if enough is None or counts[enough] == total:
            break
        rows, total = rows.where(place <= bounds[enough]), counts[enough]
        if not ends[enough].missing:
            rows = rows.where(F.col(key) <= F.lit(ends[enough].key))  # lets the scan skip files and row groups
    return rows


def global_positions(df: DataFrame, order: Sequence[Column], position: str = "position") -> DataFrame:
    """Add a 1-based position over a total order of the whole table.

    The table is range-partitioned and sorted, each row is tagged with its
    partition and its index inside it, and the sorted result is checkpointed
    to the shared checkpoint folder so that the tags are fixed even if an
    executor is lost.  A partition's offset is the running count of the
    partitions before it — one row per partition, small enough to broadcast.
    ``order`` must be a total order (end with a unique column).
    """
    shared_dir(df.sparkSession)  # the checkpoint must go to the cluster's shared folder
    tagged = df.orderBy(*order).withColumn("_tag", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    part = F.shiftright(F.col("_tag"), 33)
    index = F.col("_tag").bitwiseAND(F.lit((1 << 33) - 1))
    tagged = tagged.withColumn("_part", part).withColumn("_index", index)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    out = tagged.join(F.broadcast(offsets), "_part")
    return out.select(
        *[F.col(c) for c in df.columns], (F.col("_off") + F.col("_index") + 1).alias(position)
    )
