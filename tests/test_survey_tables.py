"""Registers, pivots, previews, sketches, zooms and replanning on small made-up tables."""

from __future__ import annotations

import datetime as dt

import fixtures
import pytest
from pyspark.sql import functions as F

from surveyqa.operators import cleaning as K
from surveyqa.operators import deployment as Dp
from surveyqa.operators.ordering import around_first_rows
from surveyqa.plans import cleaning as cleaning_plans
from surveyqa.plans import tabulate as tabulate_plans
from conftest import tables_dir


@pytest.mark.parametrize("key", ["id % 97", "IF(id % 3 = 0, NULL, id % 5)", "IF(id % 3 > 0, 'x', CAST(id AS STRING))", "NULL"])
def test_preview_selects_before_it_sorts(spark, key):
    rows = spark.range(30_000).selectExpr("id AS row_id", f"CAST({key} AS STRING) AS household_id", "'North' AS lga").repartition(5)
    around = around_first_rows(rows, 50, "household_id", drawn=300)
    assert around.count() < 3_000
    preview = K.preview_rows(rows, "North", n=50).orderBy("position").collect()
    everything = sorted((r.household_id is None, r.household_id or "", r.row_id) for r in rows.collect())
    assert [(r.household_id is None, r.household_id or "", r.row_id) for r in preview] == everything[:50]
    assert [r.position for r in preview] == list(range(1, 51))


def test_preview_of_repeated_and_of_no_rows(spark):
    rows = spark.range(5000).selectExpr("id % 2 AS row_id", "'x' AS household_id", "'North' AS lga")
    assert K.preview_rows(rows, n=10).count() == 10
    assert K.preview_rows(rows.limit(0), n=10).count() == 0


def test_sketches_count_empty_ids_and_merge_over_days(spark, tmp_path):
    rows = [("a", ""), ("a", "x"), ("a", "y"), ("a", None), ("b", ""), ("c", None)]
    ids = spark.createDataFrame(rows, "lga string, household_id string")
    found = {r.lga: (r.submissions, round(r.households_estimate)) for r in K.approx_households(ids, ["lga"]).collect()}
    assert found == {"a": (4, 3), "b": (1, 1), "c": (1, 0)}
    forms = f"{tables_dir('sf0.001')}/submissions.parquet"
    sketches = cleaning_plans.household_sketches(spark, forms, str(tmp_path / "sketches"))
    first, last = dt.date(2026, 3, 4), dt.date(2026, 3, 11)
    estimates = cleaning_plans.households_in_period(sketches, first, last).collect()
    exact = {r.lga: r for r in spark.read.parquet(forms).where(
        F.to_date("interviewed_at").between(F.lit(first), F.lit(last))).groupBy("lga").agg(
        F.count("*").alias("n"), F.count_distinct("household_id").alias("ids")).collect()}
    assert len(estimates) == len(exact)
    for r in estimates:
        assert r.submissions == exact[r.lga].n and abs(r.households_estimate - exact[r.lga].ids) <= 0.05 * exact[r.lga].ids


def test_pivot_keeps_names_apart_and_gathers_rare_columns(spark, tmp_path):
    base = fixtures.submissions(spark).limit(1).drop("lga", "enumerator_id", "people")
    cells = [("N", "a", 1), ("N", "a", 3), ("N", "A", 5), ("N", " a", None), ("E", "A", 7), ("E", "A", 1), ("E", "", 2),
             ("E", "rare", 4), (None, "a", 9), ("N", None, 9)]
    forms = base.crossJoin(spark.createDataFrame(cells, "lga string, enumerator_id string, people long"))
    forms.write.parquet(str(tmp_path / "forms"))

    def pivot(name, **options):
        out = tabulate_plans.pivot_any_columns(
            spark, str(tmp_path / "forms"), str(tmp_path / name), "lga", "enumerator_id", "people", **options).collect()
        return {(r.lga, r.enumerator_id): (r["count"], r["sum"], r.mean, r.min, r.max) for r in out}, spark.read.parquet(
            str(tmp_path / name / "pivot")), spark.read.parquet(str(tmp_path / name / "columns"))

    cells, wide, columns = pivot("all", agg="sum")
    assert len(cells) == 10 and cells["N", "a"] == (2, 4, 2.0, 1, 3) and cells["E", "a"] == (0, None, None, None, None)
    assert cells["N", " a"] == (0, None, None, None, None) and sum(c[0] for c in cells.values()) == 7
    names = {r.value: r.name for r in columns.collect()}
    assert len({n.lower() for n in names.values()}) == 5
    table = {r.lga: r for r in wide.collect()}
    assert table["N"][names["a"]] == 4 and table["N"][names["A"]] == 5 and table["E"][names[""]] == 2
    few, wide, _ = pivot("few", max_columns=2)
    assert set(few) == {(lga, e) for lga in "NE" for e in ("A", "a")} | {("N", None), ("E", None)}
    assert few["E", None] == (2, 6, 3.0, 2, 4) and sum(c[0] for c in few.values()) == 7
    assert {r.lga: r["(other)"] for r in wide.collect()} == {"N": 0, "E": 2}


def test_register_brings_spellings_and_sources_together(spark):
    points = spark.createDataFrame([("H1 ", "North"), ("h1", "north"), ("H9", None), ("", "East"), (None, "East")],
                                   "household_id string, lga string")
    forms = spark.createDataFrame([("H1", "North\t", "u1"), ("H1", "North\t", "u1"), ("H1", "East", "u2"), (" ", "East", "u3")],
                                  "household_id string, lga string, submission_uuid string")
    workbooks = spark.createDataFrame([("h1", "West"), ("H7", None)], "household_id string, lga string")
    revisits = spark.createDataFrame([("H7",), ("H7",)], "household_id string")
    found = {r.household: tuple(r)[1:] for r in K.household_register(points, forms, workbooks, revisits).collect()}
    assert found == {
        "h1": (["H1", "H1 ", "h1"], 2, 2, 1, 0, ["east", "north", "west"]),
        "h9": (["H9"], 1, 0, 0, 0, []), "h7": (["H7"], 0, 0, 1, 2, [])}


def test_replanning_without_forms_is_the_first_plan(spark):
    frame, none = fixtures.frame(spark), fixtures.submissions(spark).limit(0)
    columns = ["row_id", "survey_date", "supervisor", "enumerator"]
    again = Dp.replanned_rows(frame, none, Dp.DEFAULT_PLAN)
    assert again.count() == frame.count()
    planned = again.where("survey_date IS NOT NULL").select(columns)
    assert sorted(planned.collect()) == sorted(Dp.village_assignments(frame).select(columns).collect())
