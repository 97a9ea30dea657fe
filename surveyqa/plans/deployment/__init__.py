"""Field deployment reports and the planning job over a folder of tables.

All reports use the default team plan: 2 supervisors per LGA, 4 enumerators
each, batches of 4 villages, 20 survey days from 2026-03-02, 20 households
per village.  The ``.sql`` files beside this module state the same results
in plain SQL with window functions.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyqa.operators import deployment as Dp
from surveyqa.plans.common import BUSIEST, Busiest, busiest, read_sql
from surveyqa.session import new_run_dir
from surveyqa.sources.tables import read_path, read_stored_columns, read_table, table_path

NAMED_FILES = 20  # refused workbooks that an error names


def _frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "village_frame")


def prepare_frame_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validated frame with every revisit status filled."""
    return Dp.prepare_frame(read_stored_columns(spark, table_path(tables_dir, "village_frame"), "village_frame")).select(
        "row_id", "lga", "ward", "distribution_point", "village", "revisit_status"
    )


def lga_list_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct LGAs of the frame."""
    return Dp.lga_list(_frame(spark, tables_dir))


def supervisor_roster_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supervisors per LGA with their continuous numbers and ids."""
    return Dp.supervisor_roster(_frame(spark, tables_dir))


def enumerator_roster_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enumerator ids of every supervisor."""
    return Dp.enumerator_roster(_frame(spark, tables_dir))


def deployment_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Villages, days needed and households of the whole frame."""
    return Dp.deployment_summary(_frame(spark, tables_dir))


def deployment_summary_by_lga_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary per LGA."""
    return Dp.deployment_summary_by_lga(_frame(spark, tables_dir))


def ward_batches_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frame rows in full ward batches, with batch and slot."""
    return Dp.ward_batches(_frame(spark, tables_dir)).select("row_id", "lga", "ward", "village", "batch", "slot")


def batch_slots_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled batches with their rank, day, supervisor and date."""
    return Dp.batch_slots(_frame(spark, tables_dir)).select(
        "lga", "ward", "batch", "k", "day", "supervisor", "survey_date"
    )


def village_assignments_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled frame rows with date, supervisor and enumerator."""
    return Dp.village_assignments(_frame(spark, tables_dir)).select(
        "row_id", "survey_date", "lga", "ward", "village", "supervisor", "enumerator", "revisit_status"
    )


def revisit_plan_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled villages marked for revisit, with the revisit date."""
    return Dp.revisit_plan(Dp.village_assignments(_frame(spark, tables_dir)))


def daily_schedule_report(
    spark: SparkSession, tables_dir: str, lga: str | Column | Busiest | None = BUSIEST
) -> DataFrame:
    """One LGA's team-day schedule (the busiest LGA of the frame by default)."""
    frame = _frame(spark, tables_dir)
    chosen = busiest(frame, "lga") if lga is BUSIEST else lga
    return Dp.daily_schedule(frame, chosen).orderBy("survey_date", "lga", "supervisor")


def unscheduled_villages_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frame rows the schedule never visits, with the reason."""
    return Dp.unscheduled_villages(_frame(spark, tables_dir)).select("row_id", "lga", "ward", "village", "reason")


def schedule_by_supervisor_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workload of every supervisor."""
    return Dp.schedule_by_supervisor(_frame(spark, tables_dir))


def coverage_against_plan_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned against reached villages and households per frame LGA."""
    return Dp.coverage_against_plan(_frame(spark, tables_dir), read_table(spark, tables_dir, "submissions"))


def unreached_villages_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frame villages without any submission so far."""
    return Dp.unreached_villages(_frame(spark, tables_dir), read_table(spark, tables_dir, "submissions"))


def schedule_adherence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether interviewing began on its planned day, for every scheduled village."""
    return Dp.schedule_adherence(_frame(spark, tables_dir), read_table(spark, tables_dir, "submissions"))


def plan_deployment(
    spark: SparkSession,
    frame_path: str,
    out_dir: str,
    start_date: dt.date = Dp.DEFAULT_PLAN.start_date,
    sup_per_lga: int = Dp.DEFAULT_PLAN.sup_per_lga,
    enum_per_sup: int = Dp.DEFAULT_PLAN.enum_per_sup,
    survey_days: int = Dp.DEFAULT_PLAN.survey_days,
    households_per_village: int = Dp.DEFAULT_PLAN.households_per_village,
    villages_per_day: int = Dp.DEFAULT_PLAN.villages_per_day,
) -> DataFrame:
    """The planning job: validate the frame, schedule every LGA, write the results.

    Writes ``out_dir/assignments`` (scheduled rows, the job's one pass over
    the frame), ``out_dir/daily_schedule`` (one row per team-day, partitioned
    by survey date), ``out_dir/revisit_plan`` and ``out_dir/summary``.
    Returns the daily schedule read back from storage.
    """
    plan = Dp.TeamPlan(
        start_date=start_date, sup_per_lga=sup_per_lga, enum_per_sup=enum_per_sup,
        survey_days=survey_days, households_per_village=households_per_village,
        villages_per_day=villages_per_day,
    )
    return write_plan(read_stored_columns(spark, frame_path, "village_frame"), plan, out_dir)


def write_plan(frame: DataFrame, plan: Dp.TeamPlan, out_dir: str) -> DataFrame:
    """Check a frame, schedule it and write the tables of :func:`plan_deployment`."""
    spark = frame.sparkSession
    frame = Dp.prepare_frame(frame)
    Dp.village_assignments(frame, plan).write.mode("errorifexists").parquet(f"{out_dir}/assignments")
    assignments = spark.read.parquet(f"{out_dir}/assignments")
    days = Dp.team_days(assignments, plan)
    days.write.mode("errorifexists").partitionBy("survey_date").parquet(
        f"{out_dir}/daily_schedule"
    )
    Dp.revisit_plan(assignments, plan).write.mode("errorifexists").parquet(f"{out_dir}/revisit_plan")
    Dp.deployment_summary(frame, plan).write.mode("errorifexists").parquet(f"{out_dir}/summary")
    schedule = spark.read.schema(days.schema).parquet(f"{out_dir}/daily_schedule")
    return schedule.select(
        "survey_date", "lga", "supervisor", "ward", "village_assignments", "total_households", "revisits"
    )


def replan_unreached(
    spark: SparkSession, frame_path: str, submissions_path: str, out_dir: str, start_date: dt.date, survey_days: int
) -> DataFrame:
    """Plan the days from ``start_date`` on for the villages that no interview reached before.

    Writes ``out_dir/rows`` (every frame row not reached, with its new day and
    team if it has one) and ``out_dir/daily_schedule`` (one row per team-day).
    Returns the rows read back.
    """
    plan = replace(Dp.DEFAULT_PLAN, start_date=start_date, survey_days=survey_days)
    rows = Dp.replanned_rows(
        read_path(spark, frame_path, "village_frame"), read_path(spark, submissions_path, "submissions"), plan)
    rows.write.mode("errorifexists").parquet(f"{out_dir}/rows")
    rows = spark.read.parquet(f"{out_dir}/rows")
    Dp.team_days(rows.where(F.col("survey_date").isNotNull()), plan).write.mode("errorifexists").parquet(
        f"{out_dir}/daily_schedule")
    return rows.select("row_id", "lga", "ward", "village", "survey_date", "supervisor", "enumerator")


def replan_unreached_villages_report(
    spark: SparkSession, tables_dir: str, start_date: dt.date = dt.date(2026, 3, 12), survey_days: int = 10
) -> DataFrame:
    """Replan a folder's frame from halfway through fieldwork into a fresh run folder."""
    return replan_unreached(
        spark, table_path(tables_dir, "village_frame"), table_path(tables_dir, "submissions"),
        new_run_dir(spark, "replan_unreached_villages"), start_date, survey_days)


def plan_deployment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the planning job on a folder's frame into a fresh run folder."""
    return plan_deployment(spark, table_path(tables_dir, "village_frame"), new_run_dir(spark, "plan_deployment"))


def reference_sql(name: str) -> str:
    return read_sql(__file__, name)
