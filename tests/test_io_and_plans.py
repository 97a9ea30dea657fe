"""CSV round trips, row positions, approximate counts and physical-plan checks."""

from __future__ import annotations

import importlib
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

import fixtures
from conftest import assert_same, duck, tables_dir
from surveyqa.operators import cleaning as K
from surveyqa.operators import compare as C
from surveyqa.operators import skew
from surveyqa.operators.ordering import global_positions, positions_in_groups
from surveyqa.plans import cleaning as cleaning_plans
from surveyqa.sources.csv_sink import export_csv, read_back_text
from surveyqa.sources.tables import read_table


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up values: separators, quotes, line breaks, outer and Unicode spaces.
    rows = [
        (1, "a,b", ' "quoted" ', "line\nbreak", "x"),
        (2, "", None, "\ttab ", "x"),
        (3, None, "café ", "", None),
    ]
    df = spark.createDataFrame(rows, "id long, a string, b string, c string, part string")
    out = os.path.join(tempfile.mkdtemp(prefix="surveyqa-csv-"), "out")
    export_csv(df, out, partition_by=["part"])
    back = read_back_text(spark, out, df.columns)
    got = sorted(tuple(r) for r in back.collect())
    want = sorted(tuple(None if v is None else str(v) for v in r) for r in rows)
    assert got == want


def test_group_positions_in_small_blocks(spark):
    df = spark.range(0, 200).select(
        (F.col("id") * 7 % 200).alias("row_id"), (F.col("id") % 3).cast("string").alias("g")
    )
    got = positions_in_groups(df, ["g"], block=8).select("row_id", "position")
    from pyspark.sql import Window

    want = df.select("row_id", (F.row_number().over(Window.partitionBy("g").orderBy("row_id")) - 1).alias("position"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_global_positions_follow_the_order(spark):
    df = spark.range(0, 500).select(((F.col("id") * 37) % 500).alias("row_id")).repartition(7)
    out = global_positions(df, [F.col("row_id")]).collect()
    assert sorted((r.row_id + 1, r.position) for r in out) == [(i, i) for i in range(1, 501)]


def test_coverage_law_total_is_valid_plus_duplicates_plus_missing(spark):
    s = read_table(spark, tables_dir("odd"), "submissions")
    c = K.coverage_counts(s).first()
    missing = s.where(F.col("household_id").isNull()).count()
    assert c.total_submissions == c.valid_submissions + c.duplicate_count + missing


def test_approx_households_within_five_percent(spark):
    for folder in ("sf0.01", "odd"):
        s = read_table(spark, tables_dir(folder), "submissions")
        approx = cleaning_plans.approx_households_by_lga_report(spark, tables_dir(folder))
        exact = s.groupBy("lga").agg(F.count_distinct("household_id").alias("exact"), F.count("*").alias("n"))
        joined = approx.join(exact, approx["lga"].eqNullSafe(exact["lga"])).collect()
        assert len(joined) == exact.count()
        for r in joined:
            assert abs(r.households_estimate - r.exact) <= 0.05 * r.exact
            assert r.submissions == r.n


def test_matches_plus_mismatches_is_pairs_times_variables(spark):
    main = read_table(spark, tables_dir("odd"), "submissions")
    rev = read_table(spark, tables_dir("odd"), "revisits")
    m = C.match_counts(main, rev).first()
    pairs = C.pair_visits(main, rev).count()
    assert m.matches + m.mismatches == m.comparisons == 5 * pairs


def test_agreement_runs_without_python_and_pair_rows(spark):
    main = read_table(spark, tables_dir("sf0.001"), "submissions")
    rev = read_table(spark, tables_dir("sf0.001"), "revisits")
    plan = C.agreement_by_variable(main, rev)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    # Main rows meet the revisited ids (a semi-join, with two broadcast
    # joins tagging heavy keys), then answer counts meet answer counts.
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert len(joins) == 4 and "LeftSemi" in plan
    assert sum("var_idx" in line for line in joins) == 1


def test_first_per_household_limits_before_the_shuffle(spark):
    s = read_table(spark, tables_dir("sf0.001"), "submissions")
    plan = K.first_per_household(s)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_scans_read_only_needed_columns(spark):
    s = read_table(spark, tables_dir("sf0.001"), "submissions")
    df = K.coverage_counts(s, "Dolo")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(lga), EqualTo(lga,Dolo)]" in plan
    assert "ReadSchema: struct<household_id:string,lga:string>" in plan


def test_fixture_repartitioning_changes_nothing(spark):
    s = fixtures.submissions(spark)
    a = sorted(K.flag_duplicates(s).select("row_id", "is_duplicate").collect())
    b = sorted(K.flag_duplicates(s.repartition(5)).select("row_id", "is_duplicate").collect())
    assert a == b


@pytest.mark.parametrize(
    "module, name",
    [("cleaning", "flag_duplicates"), ("cleaning", "duplicate_groups"), ("compare", "pair_visits"),
     ("compare", "agreement_by_variable"), ("compare", "orphan_revisits"), ("compare", "revisit_timeliness")],
)
def test_heavy_keys_split_without_changing_results(spark, monkeypatch, module, name):
    # With a threshold of two rows nearly every key counts as heavy and is salted.
    monkeypatch.setattr(skew, "HEAVY_ROWS", 2)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 1)
    m = importlib.import_module(f"surveyqa.plans.{module}")
    d = tables_dir("odd")
    assert_same(getattr(m, f"{name}_report")(spark, d), duck(d), m.reference_sql(name))


def test_heavy_key_table_is_broadcast(spark):
    s = read_table(spark, tables_dir("sf0.001"), "submissions")
    plan = K.flag_duplicates(s)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" in plan and "xxhash64" in plan


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_in_household_order_shuffles_whole_rows_once(spark):
    s = read_table(spark, tables_dir("sf0.001"), "submissions")
    lines = _plan(K.clean_submissions(s, in_order=True)).splitlines()
    below = [after for line, after in zip(lines, lines[1:]) if "Exchange hashpartitioning" in line]
    assert below and not any("submission_uuid" in line for line in below)


def test_cleaning_in_household_order_equals_flagging_then_sorting(spark):
    # Made-up ids: missing, empty and repeated ones, and a row that comes twice.
    rows = [(i, hh, lga, "V") for i, (hh, lga) in enumerate(
        [("B", "X"), (None, "X"), ("A", "Y"), ("", "X"), ("b", None), ("A", "X"), (None, "Y"), ("C", "X")])]
    df = spark.createDataFrame(rows + rows[-1:], "row_id long, household_id string, lga string, village string")
    for lga in (None, "X"):
        want = K.filter_lga(K.clean_submissions(df), lga).orderBy(*K.household_order()).collect()
        assert K.clean_submissions(df, lga=lga, in_order=True).collect() == want
    assert not K.clean_submissions(df.where("false"), in_order=True).collect()


def test_ward_positions_are_numbered_within_blocks(spark):
    from surveyqa.operators import deployment as Dp

    frame = read_table(spark, tables_dir("sf0.001"), "village_frame")
    plan = _plan(Dp.schedule_rows(frame))
    in_ward = [line for line in plan.splitlines() if re.search(r"row_number.*windowspecdefinition\(lga#\d+, ward#", line)]
    assert in_ward and all("_blk" in line for line in in_ward)


def test_preview_has_no_single_task_top_n(spark):
    s = read_table(spark, tables_dir("sf0.001"), "submissions")
    plan = _plan(K.preview_rows(s.select("row_id", "household_id", "lga"), "Dolo", 10))
    assert "TakeOrderedAndProject" not in plan


def test_group_counts_aggregate_before_the_shuffle(spark):
    s = read_table(spark, tables_dir("sf0.001"), "submissions")
    plan = _plan(K.coverage_by(s, ["lga"]))
    assert "partial_count" in plan


def test_salting_spreads_a_key_holding_a_third_of_rows(spark, monkeypatch):
    # Made-up table: 15,000 forms without a household id among 40,000.
    df = spark.range(0, 40_000).select(
        F.col("id").alias("row_id"),
        F.when(F.col("id") % 8 < 3, F.lit(None)).otherwise(F.concat(F.lit("H"), F.col("id").cast("string"))).alias(
            "household_id"
        ),
    )
    monkeypatch.setattr(skew, "HEAVY_ROWS", 1_000)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 250)
    saved = {k: spark.conf.get(k) for k in (
        "spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold", "spark.sql.shuffle.partitions")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    try:
        flagged = K.flag_duplicates(df)
        sizes = [r["n"] for r in flagged.groupBy(F.spark_partition_id().alias("p")).agg(F.count("*").alias("n")).collect()]
        assert sum(sizes) == 40_000
        # Unsalted, the task holding the missing id gets about 45% of the rows.
        assert max(sizes) < 0.25 * 40_000
        assert flagged.where("is_duplicate").count() == 15_000
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def test_pairs_split_a_household_heavy_on_the_revisit_side(spark, monkeypatch):
    # Made-up tables: household H has one form but 50 revisits; X has 12 forms.
    main = spark.createDataFrame(
        [(1, "H"), (2, "K")] + [(10 + i, "X") for i in range(12)], "row_id long, household_id string"
    )
    rev = spark.createDataFrame(
        [(100 + i, "H") for i in range(50)] + [(200, "X"), (201, None)], "row_id long, household_id string"
    )
    monkeypatch.setattr(skew, "HEAVY_ROWS", 10)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 5)
    got = sorted((r.main_row_id, r.revisit_row_id) for r in C.pair_visits(main, rev).collect())
    want = [(1, 100 + i) for i in range(50)] + [(10 + i, 200) for i in range(12)]
    assert got == sorted(want)


def test_numeric_looking_folder_names_stay_text(spark):
    # Made-up rows whose partition values look like numbers.
    df = spark.createDataFrame([(1, "2024"), (2, "007")], "id long, part string")
    out = os.path.join(tempfile.mkdtemp(prefix="surveyqa-csv-"), "out")
    export_csv(df, out, partition_by=["part"])
    back = read_back_text(spark, out, df.columns)
    assert sorted(tuple(r) for r in back.collect()) == [("1", "2024"), ("2", "007")]


def test_no_report_plans_a_cross_join_or_python_row_udf(spark):
    d = tables_dir("sf0.001")
    for mod in ("compare", "cleaning", "deployment", "tabulate", "geo", "profile"):
        m = importlib.import_module(f"surveyqa.plans.{mod}")
        for name in dir(m):
            if not name.endswith("_report"):
                continue
            plan = _plan(getattr(m, name)(spark, d))
            assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
            assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
