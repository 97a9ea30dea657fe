"""Daily re-interview agreement, updated as revisits arrive.

The main survey is a table; revisits arrive as a stream.  As in the batch
comparison (:mod:`surveyqa.operators.compare`), no pair is materialised: the
main survey is reduced once to counts per (household, variable, normalised
answer) and stored, and each arriving revisit row is joined to those counts
— a revisit answer contributes as many matches as there are main rows of the
household with the same answer, and as many pairs as the household has main
rows.

Each micro-batch is joined in ``foreachBatch``, i.e. as an ordinary batch
query: adaptive execution measures the micro-batch and broadcasts it when
small, so the large stored counts are scanned, not shuffled, per batch.  The
batch's per-day sums are written under its ``batch_id`` (a replay after a
restart overwrites them), and the running table sums the per-batch rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from surveyqa.operators.compare import (
    DEFAULT_VARIABLES,
    answer_counts,
    answer_key,
    column_types,
    compared_variables,
    rate,
)
from surveyqa.sources.tables import REVISITS
from surveyqa.streaming.landing import read_landing


def read_revisits_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """Revisits arriving as Parquet files in ``landing_dir``, oldest first."""
    return read_landing(spark, landing_dir, REVISITS, files_per_batch)


def store_main_counts(
    spark: SparkSession,
    main: DataFrame,
    revisit_schema_source: DataFrame,
    path: str,
    variables: Sequence[str] = DEFAULT_VARIABLES,
    key: str = "household_id",
) -> DataFrame:
    """Write the main survey's answer counts once and return them read back."""
    vars_ = compared_variables(main, revisit_schema_source, variables)
    answer_counts(main, revisit_schema_source, key, vars_, []).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def daily_agreement(
    revisits: DataFrame,
    main_counts: DataFrame,
    main_schema_source: DataFrame,
    variables: Sequence[str] = DEFAULT_VARIABLES,
    key: str = "household_id",
) -> DataFrame:
    """Per revisit day: pairs, matches and comparisons of these revisits."""
    vars_ = compared_variables(main_schema_source, revisits, variables)
    dated = revisits.withColumn("revisit_date", F.to_date("revisited_at"))
    own_t, other_t = column_types(dated), column_types(main_schema_source)
    entries = [F.struct(F.lit(0).alias("var_idx"), F.lit(None).cast("string").alias("answer"))]
    for i, v in enumerate(vars_, start=1):
        entries.append(F.struct(F.lit(i).alias("var_idx"), answer_key(F.col(v), own_t[v], other_t[v]).alias("answer")))
    long = dated.select(F.col(key).alias("r_hh"), "revisit_date", F.inline(F.array(*entries)))
    m = main_counts.select(F.col("hh"), F.col("var_idx").alias("m_var"), F.col("answer").alias("m_answer"), "n")
    cond = (
        F.col("r_hh").eqNullSafe(F.col("hh"))
        & (F.col("var_idx") == F.col("m_var"))
        & F.col("answer").eqNullSafe(F.col("m_answer"))
    )
    joined = long.join(m, cond, "inner")
    nvars = len(vars_)
    return joined.groupBy("revisit_date").agg(
        F.sum(F.when(F.col("var_idx") == 0, F.col("n")).otherwise(F.lit(0))).cast("long").alias("pairs"),
        F.sum(F.when(F.col("var_idx") > 0, F.col("n")).otherwise(F.lit(0))).cast("long").alias("matches"),
    ).withColumn("comparisons", F.col("pairs") * nvars)


def start_daily_agreement(
    stream: DataFrame,
    main_counts: DataFrame,
    main_schema_source: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Run the per-day sums of every micro-batch into ``out_dir``."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        sums = daily_agreement(batch, main_counts, main_schema_source)
        sums.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def agreement_by_day(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current per-day agreement table (days having pairs)."""
    log = spark.read.schema(_SUMS_SCHEMA).parquet(out_dir)
    t = log.groupBy("revisit_date").agg(
        F.sum("pairs").cast("long").alias("pairs"),
        F.sum("comparisons").cast("long").alias("comparisons"),
        F.sum("matches").cast("long").alias("matches"),
    ).where(F.col("pairs") > 0)
    return t.select(
        "revisit_date", "pairs", "comparisons", "matches",
        rate(F.col("matches"), F.col("comparisons")).alias("agreement_pct"),
    )


_SUMS_SCHEMA = "revisit_date date, pairs long, matches long, comparisons long, batch_id long"
