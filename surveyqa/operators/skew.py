"""Joins that stay balanced when one key holds a large share of the rows.

A missing or placeholder household id can hold a third of a table.  A plain
shuffle join sends all of that key's rows to one task.  :func:`salted_join`
splits such *heavy* keys: their rows on the large side get a salt (a hash of
a row column, so a retried task computes the same salt) and the small side's
rows of those keys are copied once per salt.  Light keys keep salt 0 and
join as usual.

Heavy keys are those with at least ``HEAVY_ROWS`` rows on the large side, so
there are at most ``rows / HEAVY_ROWS`` of them; that bound is what makes the
heavy-key table safe to broadcast.  A heavy key gets one salt per
``ROWS_PER_SALT`` rows, so each salted piece holds
about that many rows however large the key, and the copies made of the
small side total at most ``rows / ROWS_PER_SALT`` per small-side row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key with at least this many rows on the large side is split.
HEAVY_ROWS = 1_000_000
# Rows of a heavy key per salted piece.
ROWS_PER_SALT = 1_000_000
# Hash slots that tell which values may have a match; no table of them is larger.
SLOTS = 1 << 20


def possible_matches(df: DataFrame, column: str, wanted: DataFrame, wanted_column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` may equal a ``wanted_column`` of ``wanted``, few others.

    For a join of many rows to few: most rows without a match are left out
    before the shuffle.  Only the hash slots of the wanted values are broadcast,
    at most ``SLOTS`` numbers however many values there are; the more slots are
    taken, the more rows pass.  Both columns must have the same type, and the
    join itself must still follow.
    """
    slot = lambda name: F.pmod(F.xxhash64(name), F.lit(SLOTS))
    taken = wanted.select(slot(wanted_column).alias("_slot")).distinct()
    return df.join(F.broadcast(taken), slot(column) == F.col("_slot"), "left_semi")


def _salt_count(n: Column) -> Column:
    pieces = F.ceil(n / F.lit(float(ROWS_PER_SALT)))
    return F.greatest(pieces, F.lit(2)).cast("int")


def heavy_keys(df: DataFrame, key: str, min_rows: int | None = None) -> DataFrame:
    """Keys of ``df`` holding at least ``min_rows`` rows, with their salt count,
    as ``(_heavy_key, _salts)``.

    Counting is a partial (map-side) aggregation, so the heavy keys
    themselves never meet in one task.
    """
    counts = df.groupBy(F.col(key).alias("_heavy_key")).agg(F.count(F.lit(1)).alias("_n"))
    return heavy_from_counts(counts, "_heavy_key", "_n", min_rows)


def heavy_from_counts(counts: DataFrame, key: str, rows: str, min_rows: int | None = None) -> DataFrame:
    """Heavy keys and their salt counts, from an existing table of rows per key."""
    min_rows = HEAVY_ROWS if min_rows is None else min_rows
    return counts.where(F.col(rows) >= min_rows).select(
        F.col(key).alias("_heavy_key"), _salt_count(F.col(rows)).alias("_salts")
    )


def _tag(df: DataFrame, key: str, heavy: DataFrame) -> DataFrame:
    tagged = df.join(F.broadcast(heavy), F.col(key).eqNullSafe(F.col("_heavy_key")), "left")
    return tagged.drop("_heavy_key")


def _tag_both(df: DataFrame, key: str, own: DataFrame | None, other: DataFrame | None) -> DataFrame:
    """Add ``_own_salts`` (the key is heavy on this side) and ``_other_salts``
    (heavy on the other side); null where the key is not heavy there."""
    out = df
    for name, table in (("_own_salts", own), ("_other_salts", other)):
        if table is None:
            out = out.withColumn(name, F.lit(None).cast("int"))
        else:
            out = _tag(out, key, table).withColumnRenamed("_salts", name)
    return out


def _salts_for(rows: Column | None, own: Column, other: Column, own_first: bool) -> Column:
    """Salts of one row on a grid of the two sides' pieces.

    A row belongs to one piece of its own side, by the hash of ``rows``, and is
    copied to every piece of the other side; a side that is not heavy is one
    piece.  Each pair of rows thus meets in exactly one cell.
    """
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    own, other = F.coalesce(own.cast("long"), one), F.coalesce(other.cast("long"), one)
    mine = F.pmod(F.xxhash64(rows), own) if rows is not None else zero
    return F.transform(
        F.sequence(zero, other - 1), lambda theirs: mine * other + theirs if own_first else theirs * own + mine)


def salted_join(
    big: DataFrame,
    small: DataFrame,
    big_key: str,
    small_key: str,
    how: str = "inner",
    salt_from: str = "row_id",
    min_rows: int | None = None,
    null_safe: bool = True,
    heavy: DataFrame | None = None,
    small_salt_from: str | None = None,
) -> DataFrame:
    """Join ``big`` to ``small`` on ``big_key = small_key``, splitting heavy keys.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti`` (rows of
    ``big`` are kept or matched; ``small``'s rows are copied per salt).
    ``salt_from`` names a column of ``big`` whose hash picks a row's salt.
    ``heavy`` may pass in the heavy keys when the caller already counted
    ``big``'s keys (see :func:`heavy_from_counts`).  With ``small_salt_from``
    (inner joins only), keys heavy on the small side are split too, by that
    column's hash, and ``big``'s rows of those keys are copied per salt.  A key
    heavy on both sides becomes a grid of pieces.
    """
    if heavy is None:
        heavy = heavy_keys(big, big_key, min_rows)
    small_heavy = None
    if small_salt_from is not None:
        if how != "inner":
            raise ValueError("splitting the small side's heavy keys needs an inner join")
        small_heavy = heavy_keys(small, small_key, min_rows)
    b = _tag_both(big, big_key, heavy, small_heavy)
    if small_heavy is None:
        own = F.col("_own_salts").cast("long")
        b = b.withColumn(
            "_salt", F.when(own.isNotNull(), F.pmod(F.xxhash64(F.col(salt_from)), own)).otherwise(F.lit(0).cast("long"))
        )
    else:
        b = b.withColumn("_salt", F.explode(_salts_for(F.col(salt_from), F.col("_own_salts"), F.col("_other_salts"), True)))
    b = b.drop("_own_salts", "_other_salts")
    s = _tag_both(small, small_key, small_heavy, heavy)
    s = s.withColumn(
        "_salt_s", F.explode(_salts_for(
            F.col(small_salt_from) if small_salt_from else None, F.col("_own_salts"), F.col("_other_salts"), False))
    ).drop("_own_salts", "_other_salts")
    key_cond = F.col(big_key).eqNullSafe(F.col(small_key)) if null_safe else F.col(big_key) == F.col(small_key)
    joined = b.join(s, key_cond & (F.col("_salt") == F.col("_salt_s")), how)
    return joined.drop("_salt", "_salt_s")
