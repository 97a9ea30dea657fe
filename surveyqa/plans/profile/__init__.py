"""Column profile and type-narrowing reports over a folder of survey tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surveyqa.operators import profile as Pr
from surveyqa.plans.common import read_sql
from surveyqa.session import new_run_dir
from surveyqa.sources.tables import read_path, read_table, table_path


def profile_columns_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of every submissions column."""
    out = Pr.profile_columns(read_table(spark, tables_dir, "submissions"))
    return out.orderBy("idx").drop("idx")


def narrow_types(spark: SparkSession, table_path_: str, out_dir: str, floats: bool = False) -> DataFrame:
    """The narrowing job: write the table in narrowed types with the same rows
    and values (``out_dir/table``) and the type plan (``out_dir/plan``).

    Returns the plan.
    """
    df = read_path(spark, table_path_, "submissions")
    narrowed, plan = Pr.narrow_types(df, floats)
    narrowed.write.mode("errorifexists").parquet(f"{out_dir}/table")
    plan.write.mode("errorifexists").parquet(f"{out_dir}/plan")
    return spark.read.parquet(f"{out_dir}/plan").orderBy("idx").drop("idx")


def narrow_types_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Narrow a folder's submissions table into a fresh run folder; the type plan."""
    return narrow_types(spark, table_path(tables_dir, "submissions"), new_run_dir(spark, "narrow_types"))


def reference_sql(name: str) -> str:
    return read_sql(__file__, name)
