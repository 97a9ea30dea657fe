"""Hand-worked cases on tiny made-up tables; each pins one rule of the operators."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

import fixtures
from surveyqa.functions.text import percent_text, round_half_even, supervisor_code
from surveyqa.operators import cleaning as K
from surveyqa.operators import compare as C
from surveyqa.operators import deployment as Dp
from surveyqa.operators import tabulate as Tb
from surveyqa.operators.profile import narrowing_plan

PLAN = Dp.TeamPlan(start_date=dt.date(2025, 1, 30))
ABSENT = ("sleeping_spaces", "nets_hung", "nets_not_hung")


def ids(df, col="row_id"):
    return sorted(r[0] for r in df.select(col).collect())


# --- deployment -------------------------------------------------------------


def test_supervisor_roster_numbers_over_sorted_lgas(spark):
    got = {(r.lga, r.supervisor) for r in Dp.supervisor_roster(fixtures.frame(spark), PLAN).collect()}
    assert got == {("East", "A1"), ("East", "B2"), ("North", "C3"), ("North", "D4")}


def test_deployment_summary(spark):
    r = Dp.deployment_summary(fixtures.frame(spark), PLAN).first()
    assert (r.total_villages, r.days_needed, r.total_households) == (13, 4, 260)


def test_daily_schedule_worked_example(spark):
    rows = Dp.daily_schedule(fixtures.frame(spark), None, PLAN).orderBy("survey_date", "supervisor").collect()
    got = [(str(r.survey_date), r.lga, r.supervisor, r.ward, r.village_assignments, r.total_households, r.revisits)
           for r in rows]
    assert got == [
        ("2025-01-30", "North", "C3", "W1", "a (C3_1), b (C3_2), c (C3_3), d (C3_4)", 80,
         "a (Revisit: 2025-02-01)"),
        ("2025-01-30", "North", "D4", "W1", "e (D4_1), f (D4_2), g (D4_3), h (D4_4)", 80, "No revisits"),
        ("2025-01-31", "North", "C3", "W2", "p (C3_1), q (C3_2), p (C3_3), r (C3_4)", 80,
         "p (Revisit: 2025-02-02), q (Revisit: 2025-02-02)"),
    ]


def test_one_survey_day_drops_the_second_day(spark):
    plan = Dp.TeamPlan(start_date=dt.date(2025, 1, 30), survey_days=1)
    assert Dp.daily_schedule(fixtures.frame(spark), None, plan).count() == 2


def test_unscheduled_reasons_and_law(spark):
    frame = fixtures.frame(spark)
    un = {r.row_id: r.reason for r in Dp.unscheduled_villages(frame, PLAN).collect()}
    assert un == {13: "remainder", 14: "no_area", 15: "remainder"}
    assert Dp.village_assignments(frame, PLAN).count() + len(un) == frame.count()


def test_block_positions_equal_whole_ward_positions(spark):
    frame = fixtures.frame(spark)
    small = {r.row_id: (r.position, r.supervisor) for r in Dp.schedule_rows(frame, PLAN, block=2).collect()}
    whole = {r.row_id: (r.position, r.supervisor) for r in Dp.schedule_rows(frame, PLAN).collect()}
    assert small == whole


def test_frame_missing_columns_named_together(spark):
    bad = fixtures.frame(spark).drop("ward", "village")
    with pytest.raises(Dp.FrameError, match="ward, village"):
        Dp.prepare_frame(bad)


def test_too_few_enumerators_rejected():
    with pytest.raises(ValueError):
        Dp.TeamPlan(enum_per_sup=3)


# --- cleaning ---------------------------------------------------------------


def test_flags_include_first_occurrences_and_null_ids(spark):
    flagged = K.flag_duplicates(fixtures.submissions(spark)).where("is_duplicate")
    assert ids(flagged) == [1, 3, 4, 5, 6, 7]


def test_coverage_counts_whole_and_north(spark):
    s = fixtures.submissions(spark)
    assert tuple(K.coverage_counts(s).first()) == (8, 4, 2)
    assert tuple(K.coverage_counts(s, "North").first()) == (4, 2, 1)


def test_duplicates_only_flags_before_filter(spark):
    assert ids(K.duplicates_only(fixtures.submissions(spark), "North")) == [1, 4, 5, 6]


def test_sort_by_household_nulls_last(spark):
    out = K.sort_by_household(fixtures.submissions(spark)).orderBy("position").collect()
    assert [r.row_id for r in out] == [2, 1, 3, 4, 5, 8, 6, 7]
    assert [r.position for r in out] == list(range(1, 9))


def test_first_per_household_keeps_one_null_row(spark):
    assert ids(K.first_per_household(fixtures.submissions(spark))) == [1, 2, 4, 6, 8]


def test_village_label_keeps_the_space(spark):
    labels = {r.row_id: r.village_label for r in K.village_label(fixtures.submissions(spark)).collect()}
    assert labels[3] == "East " and labels[8] == " d"


def test_eligible_interviews_substring_rule(spark):
    assert ids(K.eligible_interviews(fixtures.submissions(spark))) == [1, 2, 6, 8]


def test_submissions_with_total_sums_group_counts(spark):
    out = {(r.lga, r.is_total): (r.total_submissions, r.valid_submissions)
           for r in Tb.submissions_with_total(fixtures.submissions(spark)).collect()}
    assert out == {("East", False): (3, 2), ("North", False): (3, 2), ("Total", True): (6, 4)}


def test_frequency_table_whole_and_east(spark):
    s = fixtures.submissions(spark)
    whole = {(r.answer, r.frequency, r.percentage) for r in Tb.frequency_table(s).collect()}
    assert whole == {("Yes", 3, "75.00%"), ("No", 1, "25.00%"), ("Total", 4, "100.00%")}
    east = {(r.answer, r.frequency, r.percentage) for r in Tb.frequency_table(s, lga="East").collect()}
    assert east == {("No", 3, "100.00%"), ("Total", 3, "100.00%")}


# --- comparison -------------------------------------------------------------


def _pair_tables(spark):
    return fixtures.submissions(spark).drop(*ABSENT), fixtures.revisits(spark).drop(*ABSENT)


def test_pairs_include_null_keys(spark):
    main, rev = _pair_tables(spark)
    pairs = sorted((r.main_row_id, r.revisit_row_id) for r in C.pair_visits(main, rev).collect())
    assert pairs == [(1, 2), (2, 1), (3, 2), (4, 3), (5, 3), (6, 4), (7, 4)]


def test_agreement_by_variable_skips_absent_variables(spark):
    main, rev = _pair_tables(spark)
    got = [(r.variable, r.matches, r.pairs, r.agreement_text)
           for r in C.agreement_by_variable(main, rev).orderBy("var_pos").collect()]
    assert got == [("people", 5, 7, "71.43%"), ("nets_ok", 4, 7, "57.14%")]


def test_overall_counts_and_gate(spark):
    main, rev = _pair_tables(spark)
    o = C.agreement_overall(main, rev).first()
    assert (o.matches, o.comparisons, o.agreement_text) == (9, 14, "64.29%")
    assert tuple(C.match_counts(main, rev).first()) == (9, 5, 14)
    assert C.quality_gate(main, rev).first().passes is False


def test_strict_keys(spark):
    main, rev = _pair_tables(spark)
    o = C.agreement_overall(main, rev, match_null_keys=False).first()
    assert (o.matches, o.comparisons) == (7, 10)


def test_pair_free_agreement_equals_detail_rows(spark):
    main, rev = _pair_tables(spark)
    detail = C.compare_detail(main, rev).groupBy("variable").agg(F.count_if("match").alias("m"), F.count("*").alias("n"))
    got = {(r.variable, r.m, r.n) for r in detail.collect()}
    agg = {(r.variable, r.matches, r.pairs) for r in C.agreement_by_variable(main, rev).collect()}
    assert got == agg


# --- single values ------------------------------------------------------------


def test_supervisor_wraps_after_z(spark):
    df = spark.createDataFrame([(26,), (27,)], "n int").select(supervisor_code("n").alias("s"))
    got = [r.s for r in df.collect()]
    assert got == ["Z26", "A27"] and sorted(got) == ["A27", "Z26"]


def test_percent_rounds_half_even_on_binary_value(spark):
    df = spark.createDataFrame([(1, 32)], "a long, b long")
    pct = round_half_even(F.col("a") / F.col("b") * F.lit(100.0), 2)
    assert df.select(percent_text(pct).alias("p")).first().p == "3.12%"


def test_numbers_compare_by_value_and_text_ignores_unicode_space(spark):
    a = spark.createDataFrame([(1, "H", 5, "yes")], "row_id long, household_id string, people long, nets_ok string")
    b = spark.createDataFrame(
        [(1, "H", 5.0, " Yes\t ")], "row_id long, household_id string, people double, nets_ok string"
    )
    r = {x.variable: x.matches for x in C.agreement_by_variable(a, b, ["people", "nets_ok"]).collect()}
    assert r == {"people": 1, "nets_ok": 1}


def test_no_shared_household_reports_zero_of_zero(spark):
    main, rev = _pair_tables(spark)
    rev = rev.withColumn("household_id", F.lit("nobody"))
    rows = C.agreement_by_variable(main, rev).collect()
    assert [(r.matches, r.pairs, r.agreement_pct) for r in rows] == [(0, 0, 0.0), (0, 0, 0.0)]


def test_int32_bound_is_strict(spark):
    df = spark.createDataFrame([(2147483647,), (1,)], T.StructType([T.StructField("x", T.LongType())]))
    assert narrowing_plan(df).first().to_type == "BIGINT"
    df = spark.createDataFrame([(2147483646,), (1,)], T.StructType([T.StructField("x", T.LongType())]))
    assert narrowing_plan(df).first().to_type == "INT"


def test_single_counts_and_display_formats(spark):
    from surveyqa.functions.text import signed_text, thousands_text

    s = fixtures.submissions(spark)
    assert K.total_submissions(s).first()[0] == 8
    assert K.valid_submissions(s, "North").first()[0] == 2
    assert K.duplicate_count(s).first()[0] == 2
    df = spark.createDataFrame([(1234567, 1), (5, -1)], "n long, s int")
    got = [tuple(r) for r in df.select(thousands_text("n"), signed_text("s")).collect()]
    assert got == [("1,234,567", "+1"), ("5", "-1")]


def test_preview_cuts_at_n_in_household_order(spark):
    out = K.preview_rows(fixtures.submissions(spark), None, n=3).orderBy("position").collect()
    assert [(r.row_id, r.position) for r in out] == [(2, 1), (1, 2), (3, 3)]


def test_criteria_conditions(spark):
    from surveyqa.functions.predicates import Condition

    s = fixtures.submissions(spark)
    between = K.criteria_filter(s, [Condition("people", "between", (3, 5))])
    assert ids(between) == [1, 2, 3, 7]
    both = K.criteria_filter(s, [Condition("lga", "eq", "North"), Condition("nets_ok", "not_empty")], logic="and")
    assert ids(both) == [1, 4, 6]
    suffix = K.criteria_filter(s, [Condition("consent", "ends_with", "VERBAL", ignore_case=True),
                                   Condition("household_id", "empty")], logic="or")
    assert ids(suffix) == [6, 7]
    with pytest.raises(ValueError):
        K.criteria_filter(s, [Condition("lga", "eq", "North")], logic="xor")


def test_cross_tab_aggregates(spark):
    s = fixtures.submissions(spark)
    got = {a: {r.lga: (r.Yes, r.No) for r in Tb.cross_tab(s, "lga", "nets_ok", ["Yes", "No"], "people", a).collect()}
           for a in ("count", "sum", "min", "max", "mean")}
    # North: Yes rows people 4, null, 2; East: No rows people 5, 4, 3.
    assert got["count"] == {"North": (2, 0), "East": (0, 3)}
    assert got["sum"] == {"North": (6, None), "East": (None, 12)}
    assert got["min"] == {"North": (2, None), "East": (None, 3)}
    assert got["max"] == {"North": (4, None), "East": (None, 5)}
    assert got["mean"] == {"North": (3.0, None), "East": (None, 4.0)}
