"""Tabulation reports and the tabulation job over a folder of survey tables.

The ``.sql`` files beside this module state the same results in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from surveyqa.operators import tabulate as Tb
from surveyqa.plans.common import read_sql
from surveyqa.session import new_run_dir
from surveyqa.sources.tables import read_path, read_table, table_path


def _submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "submissions")


def submissions_by_group_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per LGA: forms with a household-size answer, and distinct households."""
    return Tb.submissions_by_group(_submissions(spark, tables_dir)).orderBy("lga")


def submissions_with_total_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-LGA group table with a Total row."""
    return Tb.submissions_with_total(_submissions(spark, tables_dir)).orderBy("is_total", "lga")


def cross_tab_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per LGA, household-size answers for each nets-used answer Yes and No."""
    return Tb.cross_tab(_submissions(spark, tables_dir), "lga", "nets_ok", ["Yes", "No"], "people", "count")


def cross_tab_mean_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per LGA, mean household size for each nets-used answer Yes and No."""
    return Tb.cross_tab(_submissions(spark, tables_dir), "lga", "nets_ok", ["Yes", "No"], "people", "mean")


def frequency_counts_report(
    spark: SparkSession, tables_dir: str, lga: str | Column | None = None
) -> DataFrame:
    """Chart data for the nets-used answer in one LGA, or in all."""
    df = _submissions(spark, tables_dir)
    return Tb.frequency_counts(df, "nets_ok", lga).orderBy("households", "answer", ascending=[False, True])


def frequency_table_report(spark: SparkSession, tables_dir: str, lga: str | Column | None = None) -> DataFrame:
    """Frequency table of the nets-used answer over distinct households."""
    return Tb.frequency_table(_submissions(spark, tables_dir), "nets_ok", lga)


def frequency_by_lga_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nets-used frequency tables of every LGA."""
    return Tb.frequency_by_lga(_submissions(spark, tables_dir), "nets_ok")


def eligible_frequency_table_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nets-used frequency table over eligible interviews only."""
    return Tb.eligible_frequency_table(_submissions(spark, tables_dir), "nets_ok")


def campaign_results_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline results per LGA and overall, over eligible households."""
    return Tb.campaign_results(_submissions(spark, tables_dir))


def tabulate_submissions(spark: SparkSession, submissions_path: str, out_dir: str) -> DataFrame:
    """The tabulation job: frequency tables of every categorical answer and the
    per-LGA group table with its total.

    Writes ``out_dir/frequencies`` partitioned by variable (one table per
    variable) and ``out_dir/groups``.  Returns the frequency tables read back.
    """
    df = read_path(spark, submissions_path, "submissions")
    Tb.frequency_tables(df).write.mode("errorifexists").partitionBy("variable").parquet(f"{out_dir}/frequencies")
    Tb.submissions_with_total(df).write.mode("errorifexists").parquet(f"{out_dir}/groups")
    out = spark.read.parquet(f"{out_dir}/frequencies")
    return out.select("variable", "answer", "is_total", "frequency", "percentage")


def tabulate_submissions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the tabulation job on a folder of tables into a fresh run folder."""
    return tabulate_submissions(spark, table_path(tables_dir, "submissions"), new_run_dir(spark, "tabulate_submissions"))


MAX_COLUMNS = 2000  # of a pivot table
OTHER = "(other)"  # heads the column of all further values


def pivot_any_columns(
    spark: SparkSession, submissions_path: str, out_dir: str, row: str, column: str, value: str,
    agg: str = "count", max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Pivot the submissions by two columns whose values are found in the data.

    Writes ``out_dir/cells`` (all figures of every cell), ``out_dir/pivot`` (the
    table itself, with the figure ``agg``) and ``out_dir/columns`` (the value
    behind each column name: values may differ in case only, names may not).
    With more than ``max_columns`` values the commonest get columns and the rest
    share one.  Returns the cells.
    """
    Tb.pair_statistics(read_path(spark, submissions_path, "submissions"), row, column, value).write.mode(
        "errorifexists").parquet(f"{out_dir}/pairs")
    pairs = spark.read.parquet(f"{out_dir}/pairs")
    found = Tb.commonest(pairs, column, max_columns + 1)
    columns = found if len(found) <= max_columns else Tb.commonest(pairs, column, max_columns)
    Tb.pivot_cells(pairs, row, column, columns).write.mode("errorifexists").parquet(f"{out_dir}/cells")
    cells = spark.read.parquet(f"{out_dir}/cells")
    names = Tb.column_names(columns, [row, OTHER])
    if len(found) > max_columns:
        columns, names = [*columns, None], [*names, OTHER]
    kind = dict(pairs.dtypes)[column]
    spark.createDataFrame(list(zip(names, columns)), f"name string, value {kind}").write.mode("errorifexists").parquet(
        f"{out_dir}/columns")
    if columns:
        Tb.wide_pivot(cells, row, column, columns, names, agg).write.mode("errorifexists").parquet(f"{out_dir}/pivot")
    return cells


def pivot_any_columns_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Household sizes per LGA and enumerator, pivoted into a fresh run folder; the cells."""
    return pivot_any_columns(
        spark, table_path(tables_dir, "submissions"), new_run_dir(spark, "pivot_any_columns"), "lga", "enumerator_id", "people")


def reference_sql(name: str) -> str:
    return read_sql(__file__, name)
