"""Re-interview comparison reports over a folder of survey tables.

Each function takes ``(spark, tables_dir)`` and reads ``submissions`` and
``revisits`` from that folder.  The ``.sql`` files beside this module state
the same results in plain SQL over tables of those names; the tests run them
on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyqa.operators import compare as C
from surveyqa.operators.tabulate import submissions_with_total
from surveyqa.plans.common import read_sql
from surveyqa.session import new_run_dir
from surveyqa.sources.csv_sink import export_csv, read_back_text
from surveyqa.sources.tables import read_path, read_table, table_path


DETAIL_COLUMNS = (
    "main_row_id", "revisit_row_id", "variable", "village_label", "household_id",
    "main_value", "revisit_value", "match", "score",
)


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "submissions"), read_table(spark, tables_dir, "revisits")


def agreement_by_variable_report(
    spark: SparkSession, tables_dir: str, lga: str | Column | None = None
) -> DataFrame:
    """Matches, pairs and agreement per compared variable (all LGAs by default)."""
    main, rev = _tables(spark, tables_dir)
    out = C.agreement_by_variable(main, rev, lga=lga)
    return out.orderBy("var_pos").drop("var_pos")


def agreement_overall_report(
    spark: SparkSession, tables_dir: str, lga: str | Column | None = None
) -> DataFrame:
    """Pooled agreement over all compared variables; one row."""
    main, rev = _tables(spark, tables_dir)
    return C.agreement_overall(main, rev, lga=lga)


def match_counts_report(spark: SparkSession, tables_dir: str, lga: str | Column | None = None) -> DataFrame:
    """Total matches, mismatches and comparisons; one row."""
    main, rev = _tables(spark, tables_dir)
    return C.match_counts(main, rev, lga=lga)


def quality_gate_report(
    spark: SparkSession, tables_dir: str, lga: str | Column | None = None, threshold: float = 96.0
) -> DataFrame:
    """Whether pooled agreement reaches the data-quality threshold; one row."""
    main, rev = _tables(spark, tables_dir)
    return C.quality_gate(main, rev, threshold=threshold, lga=lga)


def agreement_strict_keys_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-variable agreement when null household ids may not pair."""
    main, rev = _tables(spark, tables_dir)
    out = C.agreement_by_variable(main, rev, match_null_keys=False)
    return out.orderBy("var_pos").select("variable", "matches", "pairs", "agreement_pct")


def agreement_by_lga_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per main-survey LGA (as written) and variable: matches, pairs, rate."""
    return _agreement_by_lga(*_tables(spark, tables_dir))


def _agreement_by_lga(main: DataFrame, rev: DataFrame) -> DataFrame:
    out = C.agreement_by_group(main, rev, main_groups=["lga"])
    return out.select(
        "lga", "variable", "matches", "pairs",
        C.rate(F.col("matches"), F.col("pairs")).alias("agreement_pct"),
    )


def agreement_by_enumerator_report(
    spark: SparkSession, tables_dir: str, threshold: float = 96.0
) -> DataFrame:
    """Per enumerator of the main interview: pooled agreement and the 96% verdict."""
    main, rev = _tables(spark, tables_dir)
    per_var = C.agreement_by_group(main, rev, main_groups=["enumerator_id"])
    pooled = C.pooled_by_group(per_var, ["enumerator_id"], threshold)
    return pooled.select("enumerator_id", "matches", "comparisons", "agreement_pct", "passes")


def pair_visits_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (main row, revisit row) pair of the same household id."""
    main, rev = _tables(spark, tables_dir)
    return C.pair_visits(main, rev).select("main_row_id", "revisit_row_id", "household_id")


def compare_detail_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per pair and compared variable with both answers and the score."""
    main, rev = _tables(spark, tables_dir)
    return C.compare_detail(main, rev).select(*DETAIL_COLUMNS)


def mismatched_answers_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the disagreeing answers, with interviewer and checker, for follow-up."""
    main, rev = _tables(spark, tables_dir)
    return C.mismatched_answers(main, rev)


def orphan_revisits_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revisits whose household id matches no submission."""
    main, rev = _tables(spark, tables_dir)
    return C.orphan_revisits(main, rev).select("row_id", "household_id", "checker_id")


def revisit_timeliness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per checker: revisits, known households, lag after the first interview."""
    main, rev = _tables(spark, tables_dir)
    return C.revisit_timeliness(main, rev)


def compare_revisits(
    spark: SparkSession,
    submissions_path: str,
    revisits_path: str,
    out_dir: str,
    lga: str | None = None,
    threshold: float = C.DEFAULT_THRESHOLD,
) -> DataFrame:
    """The comparison job: read both tables, write the detail and the verdict.

    Writes ``out_dir/detail`` (one row per pair and variable, partitioned by
    variable), ``out_dir/by_variable`` and ``out_dir/verdict`` (pooled
    agreement and whether it reaches ``threshold``).  Returns the
    per-variable table read back from storage.
    """
    return write_comparison(
        read_path(spark, submissions_path, "submissions"), read_path(spark, revisits_path, "revisits"), out_dir, lga, threshold)


def write_comparison(
    main: DataFrame, rev: DataFrame, out_dir: str, lga: str | None = None, threshold: float = C.DEFAULT_THRESHOLD
) -> DataFrame:
    """Write the tables of :func:`compare_revisits` for any main survey and revisits."""
    spark = main.sparkSession
    detail = C.compare_detail(main, rev, lga=lga)
    detail.write.mode("errorifexists").partitionBy("variable").parquet(f"{out_dir}/detail")
    by_var = C.agreement_by_variable(main, rev, lga=lga)
    by_var.write.mode("errorifexists").parquet(f"{out_dir}/by_variable")
    by_var = spark.read.parquet(f"{out_dir}/by_variable")
    pooled = by_var.agg(
        F.sum("matches").cast("long").alias("matches"), F.sum("pairs").cast("long").alias("comparisons")
    )
    verdict = pooled.select(
        "matches",
        "comparisons",
        C.rate(F.col("matches"), F.col("comparisons")).alias("agreement_pct"),
        F.lit(float(threshold)).alias("threshold"),
        C.passes_threshold(F.col("matches"), F.col("comparisons"), threshold).alias("passes"),
    )
    verdict.write.mode("errorifexists").parquet(f"{out_dir}/verdict")
    return by_var.orderBy("var_pos").drop("var_pos")


def _stored(table: DataFrame, path: str) -> DataFrame:
    table.write.mode("errorifexists").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def compare_revisits_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the comparison job on a folder of tables into a fresh run folder."""
    return compare_revisits(
        spark,
        table_path(tables_dir, "submissions"),
        table_path(tables_dir, "revisits"),
        new_run_dir(spark, "compare_revisits"),
    )


def repair_revisit_ids_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Households that unknown revisit ids may stand for."""
    main, rev = _tables(spark, tables_dir)
    return C.repair_revisit_ids(main, rev)


def export_report_tables(
    spark: SparkSession, submissions_path: str, revisits_path: str, out_dir: str, lga: str | Column | None = None
) -> DataFrame:
    """Export the detailed comparison and the per-LGA pivot table as CSV.

    Writes ``out_dir/comparison`` (``lga`` filters its main-survey rows) and
    ``out_dir/pivot`` (with its Total row).  Returns the comparison's text read back.
    """
    main = read_path(spark, submissions_path, "submissions")
    detail = C.compare_detail(main, read_path(spark, revisits_path, "revisits"), lga=lga).select(*DETAIL_COLUMNS)
    export_csv(detail, f"{out_dir}/comparison")
    export_csv(submissions_with_total(main), f"{out_dir}/pivot")
    return read_back_text(spark, f"{out_dir}/comparison", DETAIL_COLUMNS)


def export_report_tables_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export a folder's comparison and pivot tables to a fresh run folder."""
    return export_report_tables(
        spark, table_path(tables_dir, "submissions"), table_path(tables_dir, "revisits"),
        new_run_dir(spark, "export_report_tables"))


def reference_sql(name: str) -> str:
    return read_sql(__file__, name)
