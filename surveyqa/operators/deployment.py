"""Field deployment: which team visits which villages on which day.

Each LGA gets ``S`` supervisors, numbered continuously over the sorted LGA
names (``A1``, ``B2`` … ``Z26``, ``A27``), and each supervisor leads ``E``
enumerators (``C3_1`` … ``C3_4``).  Every ward's villages are cut, in sheet
order, into full batches of ``B``; the remainder is left out.  Each day,
each supervisor of an LGA takes the next batch in (ward, batch) order, for
``D`` days.

That dealing loop reduces to arithmetic.  With ``p`` a row's position in its
ward, ``batch = p div B``; with ``k`` the rank of the (ward, batch) pair in
its LGA, ``day = k div S`` and the supervisor slot is ``k mod S``.  ``k`` is
the number of full batches in earlier wards of the LGA plus ``batch``, so it
comes from a running sum over a table of one row per ward.  Positions are
computed in blocks (see :mod:`surveyqa.operators.ordering`), so no task
sorts a whole ward or LGA, and the frame meets the small per-block table in
a single join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveyqa.functions.predicates import equals_param
from surveyqa.functions.text import normalized_name, strip_space, supervisor_code
from surveyqa.operators.ordering import DEFAULT_BLOCK

REQUIRED_COLUMNS = ("lga", "ward", "distribution_point", "village", "revisit_status")


class FrameError(ValueError):
    """The village frame lacks required columns."""


@dataclass(frozen=True)
class TeamPlan:
    """Team and calendar parameters of a deployment."""

    start_date: dt.date = dt.date(2026, 3, 2)
    sup_per_lga: int = 2
    enum_per_sup: int = 4
    survey_days: int = 20
    households_per_village: int = 20
    villages_per_day: int = 4
    batch_size: int = 4
    revisit_lag_days: int = 2

    def __post_init__(self) -> None:
        for name in ("sup_per_lga", "enum_per_sup", "survey_days", "households_per_village",
                     "villages_per_day", "batch_size"):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")
        if self.enum_per_sup < self.batch_size:
            raise ValueError(
                f"each supervisor needs at least {self.batch_size} enumerators, one per village of a batch"
            )


DEFAULT_PLAN = TeamPlan()


def prepare_frame(frame: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Check the required columns (naming every missing one) and fill a
    missing revisit status with ``NO``; other values pass through unchanged."""
    missing = [c for c in required if c not in frame.columns]
    if missing:
        raise FrameError("village frame is missing required columns: " + ", ".join(missing))
    return frame.withColumn(
        "revisit_status", F.coalesce(F.col("revisit_status").cast("string"), F.lit("NO"))
    )


def lga_list(frame: DataFrame) -> DataFrame:
    """Distinct non-null LGAs with their 1-based position by code point.

    The window runs over the distinct names only (one row per LGA).
    """
    names = frame.where(F.col("lga").isNotNull()).select("lga").distinct()
    return names.select(F.row_number().over(Window.orderBy("lga")).cast("int").alias("position"), "lga")


def supervisor_roster(frame: DataFrame, plan: TeamPlan = DEFAULT_PLAN) -> DataFrame:
    """``S`` supervisors per LGA, numbered continuously over the sorted LGAs."""
    s = plan.sup_per_lga
    roster = lga_list(frame).select(
        "lga", "position", F.explode(F.sequence(F.lit(1), F.lit(s))).alias("sup_idx")
    )
    number = ((F.col("position") - 1) * s + F.col("sup_idx")).cast("int")
    return roster.select(
        "lga",
        F.col("sup_idx").cast("int").alias("sup_idx"),
        number.alias("supervisor_number"),
        supervisor_code(number).alias("supervisor"),
    )


def enumerator_roster(frame: DataFrame, plan: TeamPlan = DEFAULT_PLAN) -> DataFrame:
    """Each supervisor's enumerators ``<supervisor>_1`` … ``<supervisor>_E``."""
    roster = supervisor_roster(frame, plan)
    j = F.explode(F.sequence(F.lit(1), F.lit(plan.enum_per_sup))).alias("j")
    return roster.select("lga", "supervisor", j).select(
        "lga", "supervisor", F.concat(F.col("supervisor"), F.lit("_"), F.col("j").cast("string")).alias("enumerator")
    )


def _village_count() -> Column:
    # Distinct names compared exactly; a missing name counts as one more.
    return F.count_distinct("village") + F.max(F.col("village").isNull().cast("int"))


def deployment_summary(
    frame: DataFrame, plan: TeamPlan = DEFAULT_PLAN, lga: str | Column | None = None
) -> DataFrame:
    """Villages, days needed at ``villages_per_day`` and households to cover.

    The figures ignore team counts, so they need not agree with the schedule.
    """
    cond = equals_param("lga", lga)
    df = frame if cond is None else frame.where(cond)
    total = F.coalesce(_village_count(), F.lit(0)).cast("long")
    out = df.agg(total.alias("total_villages"))
    return out.select(
        "total_villages",
        F.lit(plan.villages_per_day).cast("int").alias("villages_per_day"),
        F.ceil(F.col("total_villages") / F.lit(plan.villages_per_day)).cast("long").alias("days_needed"),
        (F.col("total_villages") * plan.households_per_village).cast("long").alias("total_households"),
        F.lit(plan.sup_per_lga).cast("int").alias("sup_per_lga"),
        F.lit(plan.enum_per_sup).cast("int").alias("enum_per_sup"),
        F.lit(plan.households_per_village).cast("int").alias("households_per_village"),
    )


def deployment_summary_by_lga(frame: DataFrame, plan: TeamPlan = DEFAULT_PLAN) -> DataFrame:
    """The summary per non-null LGA."""
    g = frame.where(F.col("lga").isNotNull()).groupBy("lga").agg(_village_count().cast("long").alias("total_villages"))
    return g.select(
        "lga",
        "total_villages",
        F.ceil(F.col("total_villages") / F.lit(plan.villages_per_day)).cast("long").alias("days_needed"),
        (F.col("total_villages") * plan.households_per_village).cast("long").alias("total_households"),
    )


def schedule_rows(
    frame: DataFrame, plan: TeamPlan = DEFAULT_PLAN, block: int = DEFAULT_BLOCK, numbered_by: DataFrame | None = None
) -> DataFrame:
    """Every frame row with its place in the schedule, or why it has none.

    Adds ``position`` (in its ward), ``batch``, ``slot``, ``k``, ``day``,
    ``survey_date``, ``supervisor``, ``enumerator`` and ``reason``: null when
    scheduled, else ``no_area`` (missing LGA or ward), ``remainder`` (not in
    a full batch) or ``past_last_day``.  Supervisor numbers count every
    non-null LGA of ``frame``, so filter LGAs after this step, not before, or
    pass the whole frame as ``numbered_by`` to schedule some of its rows.
    """
    b, s = plan.batch_size, plan.sup_per_lga
    has_area = F.col("lga").isNotNull() & F.col("ward").isNotNull()
    area = frame.where(has_area).withColumn("_blk", F.expr(f"row_id div {int(block)}"))

    # Small tables: one row per (lga, ward, block), per (lga, ward), per lga.
    blocks = area.groupBy("lga", "ward", "_blk").agg(F.count(F.lit(1)).alias("_n"))
    in_ward = Window.partitionBy("lga", "ward").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_off", F.coalesce(F.sum("_n").over(in_ward), F.lit(0)))
    wards = blocks.groupBy("lga", "ward").agg(F.sum("_n").alias("_ward_rows"))
    wards = wards.withColumn("_full", F.expr(f"_ward_rows div {b}"))
    earlier = Window.partitionBy("lga").orderBy("ward").rowsBetween(Window.unboundedPreceding, -1)
    wards = wards.withColumn("_ward_off", F.coalesce(F.sum("_full").over(earlier), F.lit(0)))
    lgas = lga_list(frame if numbered_by is None else numbered_by).select(F.col("lga").alias("_l"), (F.col("position") - 1).alias("_r"))
    small = (
        blocks.join(wards, ["lga", "ward"])
        .join(lgas, F.col("lga") == F.col("_l"))
        .select(
            F.col("lga").alias("_sl"), F.col("ward").alias("_sw"), F.col("_blk").alias("_sb"),
            "_off", "_ward_rows", "_full", "_ward_off", "_r",
        )
    )

    # The one join of frame rows: each (lga, ward, block) key holds at most
    # ``block`` rows, so no key is heavy.
    local = F.row_number().over(Window.partitionBy("lga", "ward", "_blk").orderBy("row_id")) - 1
    numbered = area.withColumn("_local", local)
    joined = numbered.join(
        small,
        (F.col("lga") == F.col("_sl")) & (F.col("ward") == F.col("_sw")) & (F.col("_blk") == F.col("_sb")),
    )
    p = F.col("_off") + F.col("_local")
    batch = F.expr(f"position div {b}")
    k = F.col("_ward_off") + F.col("batch")
    sched = (
        joined.withColumn("position", p)
        .withColumn("batch", batch.cast("int"))
        .withColumn("slot", (F.pmod(F.col("position"), F.lit(b)) + 1).cast("int"))
        .withColumn("k", k.cast("int"))
        .withColumn("day", F.expr(f"k div {s}").cast("int"))
    )
    number = F.col("_r") * s + F.pmod(F.col("k"), F.lit(s)) + 1
    supervisor = supervisor_code(number)
    reason = (
        F.when(F.col("batch") >= F.col("_full"), F.lit("remainder"))
        .when(F.col("day") >= plan.survey_days, F.lit("past_last_day"))
    )
    sched = (
        sched.withColumn("survey_date", F.date_add(F.lit(plan.start_date), F.col("day")))
        .withColumn("supervisor", supervisor)
        .withColumn("enumerator", F.concat(supervisor, F.lit("_"), F.col("slot").cast("string")))
        .withColumn("reason", reason)
    )
    extra = ["position", "batch", "slot", "k", "day", "survey_date", "supervisor", "enumerator", "reason"]
    scheduled = sched.select(*frame.columns, *extra)
    no_area = frame.where(~has_area).select(
        *frame.columns,
        *[F.lit(None).cast(t).alias(c) for c, t in [
            ("position", "long"), ("batch", "int"), ("slot", "int"), ("k", "int"), ("day", "int"),
            ("survey_date", "date"), ("supervisor", "string"), ("enumerator", "string"),
        ]],
        F.lit("no_area").alias("reason"),
    )
    return scheduled.unionByName(no_area)


def ward_batches(frame: DataFrame, plan: TeamPlan = DEFAULT_PLAN) -> DataFrame:
    """Rows in full batches of their ward, with ``batch`` and ``slot``."""
    rows = schedule_rows(frame, plan)
    return rows.where(F.col("reason").isNull() | (F.col("reason") == "past_last_day"))


def village_assignments(frame: DataFrame, plan: TeamPlan = DEFAULT_PLAN) -> DataFrame:
    """Scheduled rows with survey date, supervisor and enumerator.

    A missing revisit status shows ``NO``.
    """
    rows = schedule_rows(frame, plan).where(F.col("reason").isNull())
    return rows.withColumn("revisit_status", F.coalesce(F.col("revisit_status"), F.lit("NO")))


def batch_slots(frame: DataFrame, plan: TeamPlan = DEFAULT_PLAN) -> DataFrame:
    """One row per scheduled (lga, ward, batch): rank, day, supervisor, date."""
    rows = village_assignments(frame, plan)
    return rows.groupBy("lga", "ward", "batch").agg(
        F.first("k").alias("k"), F.first("day").alias("day"),
        F.first("supervisor").alias("supervisor"), F.first("survey_date").alias("survey_date"),
    )


def unscheduled_villages(frame: DataFrame, plan: TeamPlan = DEFAULT_PLAN) -> DataFrame:
    """Frame rows the schedule never visits, each with its reason."""
    return schedule_rows(frame, plan).where(F.col("reason").isNotNull())


def is_marked_for_revisit(status: str | Column = "revisit_status") -> Column:
    """Stripped, upper-cased status equals ``YES``; a missing status is ``NO``."""
    c = F.col(status) if isinstance(status, str) else status
    return F.coalesce(F.upper(strip_space(c)) == F.lit("YES"), F.lit(False))


def revisit_plan(assignments: DataFrame, plan: TeamPlan = DEFAULT_PLAN) -> DataFrame:
    """Scheduled villages marked for revisit, with the revisit date; distinct per team-day."""
    marked = assignments.where(is_marked_for_revisit())
    return marked.select(
        "survey_date", "lga", "supervisor", "village",
        F.date_add(F.col("survey_date"), plan.revisit_lag_days).alias("revisit_date"),
    ).distinct()


def team_days(assignments: DataFrame, plan: TeamPlan = DEFAULT_PLAN) -> DataFrame:
    """One row per (date, LGA, supervisor): ward, ordered villages with their
    enumerators, households, and the sorted distinct revisits.

    A team-day holds one batch, so every group is ``B`` rows.
    """
    village = F.coalesce(F.col("village"), F.lit(""))
    label = F.concat(village, F.lit(" ("), F.col("enumerator"), F.lit(")"))
    revisit_date = F.date_format(F.date_add(F.col("survey_date"), plan.revisit_lag_days), "yyyy-MM-dd")
    revisit = F.when(
        is_marked_for_revisit(), F.concat(village, F.lit(" (Revisit: "), revisit_date, F.lit(")"))
    )
    g = assignments.groupBy("survey_date", "lga", "supervisor").agg(
        F.first("ward").alias("ward"),
        F.array_sort(F.collect_list(F.struct("row_id", label.alias("text")))).alias("_items"),
        F.count(F.lit(1)).alias("_rows"),
        F.array_sort(F.collect_set(revisit)).alias("_revisits"),
    )
    return g.select(
        "survey_date", "lga", "supervisor", "ward",
        F.array_join(F.transform("_items", lambda x: x["text"]), ", ").alias("village_assignments"),
        (F.col("_rows") * plan.households_per_village).cast("long").alias("total_households"),
        F.when(F.size("_revisits") > 0, F.array_join("_revisits", ", "))
        .otherwise(F.lit("No revisits"))
        .alias("revisits"),
    )


def daily_schedule(frame: DataFrame, lga: str | Column | None, plan: TeamPlan = DEFAULT_PLAN) -> DataFrame:
    """One LGA's team-day schedule; supervisor numbers come from the whole frame."""
    assignments = village_assignments(frame, plan)
    cond = equals_param("lga", lga)
    if cond is not None:
        assignments = assignments.where(cond)
    return team_days(assignments, plan)


def schedule_by_supervisor(frame: DataFrame, plan: TeamPlan = DEFAULT_PLAN) -> DataFrame:
    """Per supervisor: days worked, villages, households, revisits, first and last day."""
    a = village_assignments(frame, plan)
    revisit_key = F.when(is_marked_for_revisit(), F.struct("survey_date", "village"))
    return a.groupBy("supervisor", "lga").agg(
        F.count_distinct("survey_date").alias("days"),
        F.count(F.lit(1)).alias("villages"),
        (F.count(F.lit(1)) * plan.households_per_village).cast("long").alias("households"),
        F.count_distinct(revisit_key).alias("revisits"),
        F.min("survey_date").alias("first_day"),
        F.max("survey_date").alias("last_day"),
    )


def coverage_against_plan(
    frame: DataFrame, submissions: DataFrame, plan: TeamPlan = DEFAULT_PLAN, key: str = "household_id"
) -> DataFrame:
    """Per frame LGA: planned against reached villages and households.

    Names match after stripping outer white space and ignoring case; a
    missing name never matches.
    """
    f = frame.select(normalized_name("lga").alias("lga"), normalized_name("village").alias("village"))
    f = f.where(F.col("lga").isNotNull())
    s = submissions.select(normalized_name("lga").alias("lga"), normalized_name("village").alias("village"), key)
    s = s.where(F.col("lga").isNotNull())
    planned = f.where(F.col("village").isNotNull()).distinct()
    visited = s.where(F.col("village").isNotNull()).select("lga", "village").distinct()
    reached = planned.join(visited, ["lga", "village"], "left_semi").groupBy("lga").agg(
        F.count(F.lit(1)).alias("reached_villages")
    )
    planned_n = f.groupBy("lga").agg(F.count_distinct("village").alias("planned_villages"))
    households = s.groupBy("lga").agg(F.count_distinct(key).alias("reached_households"))
    out = planned_n.join(reached, "lga", "left").join(households, "lga", "left")
    return out.select(
        "lga",
        "planned_villages",
        F.coalesce(F.col("reached_villages"), F.lit(0)).cast("long").alias("reached_villages"),
        (F.col("planned_villages") * plan.households_per_village).cast("long").alias("planned_households"),
        F.coalesce(F.col("reached_households"), F.lit(0)).cast("long").alias("reached_households"),
    )


def unreached_villages(frame: DataFrame, submissions: DataFrame) -> DataFrame:
    """Frame villages no submission has reached yet, for re-deployment.

    Names are matched after stripping outer white space and ignoring case,
    as in :func:`coverage_against_plan`; one row per normalised (LGA, ward,
    village) of the frame with the number of frame rows behind it.
    """
    f = frame.select(
        normalized_name("lga").alias("lga"), normalized_name("ward").alias("ward"),
        normalized_name("village").alias("village"),
    ).where(F.col("lga").isNotNull() & F.col("village").isNotNull())
    planned = f.groupBy("lga", "ward", "village").agg(F.count(F.lit(1)).alias("frame_rows"))
    visited = submissions.select(
        normalized_name("lga").alias("_vl"), normalized_name("village").alias("_vv")
    ).where(F.col("_vl").isNotNull() & F.col("_vv").isNotNull()).distinct()
    cond = (F.col("lga") == F.col("_vl")) & (F.col("village") == F.col("_vv"))
    return planned.join(visited, cond, "left_anti")


def replanned_rows(frame: DataFrame, submissions: DataFrame, plan: TeamPlan) -> DataFrame:
    """Schedule anew the frame rows that no form received before ``plan.start_date`` reached.

    A form reaches a row when LGA, ward and village agree after stripping outer
    white space and ignoring case; a missing name agrees with none.  The rows
    left are batched and dealt out by themselves, but each LGA keeps its
    supervisors.  Rows without a day have no date, supervisor or enumerator.
    """
    names = ("lga", "ward", "village")
    before = F.lit(plan.start_date).cast("timestamp_ntz")
    reached = submissions.where(F.col("submitted_at") < before).select(
        *[normalized_name(n).alias(f"_{n}") for n in names]).distinct()
    left = frame.join(reached, [normalized_name(n) == F.col(f"_{n}") for n in names], "left_anti")
    rows = schedule_rows(left, plan, numbered_by=frame)
    planned = F.col("reason").isNull()
    return rows.select(*frame.columns, *[
        F.when(planned, F.col(c)).alias(c) for c in ("survey_date", "supervisor", "enumerator")])


def schedule_adherence(frame: DataFrame, submissions: DataFrame, plan: TeamPlan = DEFAULT_PLAN) -> DataFrame:
    """Scheduled villages with the day interviewing began there, against the planned day.

    Forms belong to a village by LGA, ward and village name, compared after
    stripping outer white space and ignoring case.  They are reduced to one
    row per village before they meet the schedule.
    """
    names = ("lga", "ward", "village")
    begun = submissions.where(F.col("interviewed_at").isNotNull()).groupBy(
        *[normalized_name(n).alias(f"_{n}") for n in names]
    ).agg(F.count(F.lit(1)).alias("_interviews"), F.to_date(F.min("interviewed_at")).alias("first_day"))
    same = [normalized_name(n) == F.col(f"_{n}") for n in names]
    days_off = F.datediff("first_day", "survey_date")
    status = (
        F.when(F.col("first_day").isNull(), "unvisited").when(days_off == 0, "on_day")
        .when(days_off < 0, "early").otherwise("late"))
    return village_assignments(frame, plan).join(begun, same, "left").select(
        "row_id", "survey_date", *names, "supervisor", F.coalesce("_interviews", F.lit(0)).alias("interviews"),
        "first_day", days_off.alias("days_off"), status.alias("status"))
