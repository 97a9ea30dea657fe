"""Running coverage per LGA and interview day while forms arrive, late ones too.

Two streaming aggregations read the same submissions stream:

* forms per (interview day, LGA) — a plain count;
* households per (interview day, LGA) — the stream is first deduplicated on
  (day, LGA, household id), then counted.  Deduplication state is spread by
  the whole triple, so no single LGA or day lands in one task.

No watermark is set: a form arriving thirty days late still updates its
interview day, at the price of keeping the deduplication state.  Each query
keeps its progress in its own checkpoint folder, so a restart resumes after
the last committed micro-batch and never counts a form twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from surveyqa.sources.tables import SUBMISSIONS
from surveyqa.streaming.landing import read_landing
from surveyqa.streaming.sinks import latest_values, write_update_log

KEYS = ["interview_date", "lga"]


def read_submissions_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """Submissions arriving as Parquet files in ``landing_dir``, oldest first."""
    return read_landing(spark, landing_dir, SUBMISSIONS, files_per_batch)


def forms_per_day(stream: DataFrame) -> DataFrame:
    return stream.groupBy(F.to_date("interviewed_at").alias("interview_date"), "lga").agg(
        F.count(F.lit(1)).alias("submissions")
    )


def households_per_day(stream: DataFrame, key: str = "household_id") -> DataFrame:
    days = stream.select(F.to_date("interviewed_at").alias("interview_date"), "lga", key)
    distinct = days.dropDuplicates(["interview_date", "lga", key])
    return distinct.groupBy("interview_date", "lga").agg(F.count(F.col(key)).alias("households"))


def start_coverage_by_lga_day(
    stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Start both running aggregations; returns the two queries."""
    queries = []
    for name, agg in (("submissions", forms_per_day(stream)), ("households", households_per_day(stream))):
        writer = (
            agg.writeStream.outputMode("update")
            .foreachBatch(write_update_log(f"{out_dir}/{name}"))
            .option("checkpointLocation", f"{checkpoint_dir}/{name}")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer
        queries.append(writer.start())
    return queries


def coverage_by_lga_day(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current running table: forms and distinct households per day and LGA."""
    forms = latest_values(spark, f"{out_dir}/submissions", KEYS)
    households = latest_values(spark, f"{out_dir}/households", KEYS).select(
        F.col("interview_date").alias("_d"), F.col("lga").alias("_l"), "households"
    )
    cond = F.col("interview_date").eqNullSafe(F.col("_d")) & F.col("lga").eqNullSafe(F.col("_l"))
    joined = forms.join(households, cond, "left")
    return joined.select(
        "interview_date", "lga", F.col("submissions").cast("long").alias("submissions"),
        F.coalesce(F.col("households"), F.lit(0)).cast("long").alias("households"),
    )
