"""Hand-worked cases of the audit jobs; all forms and workbooks are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import fixtures

from surveyqa.functions.predicates import Condition, Group
from surveyqa.operators import cleaning as K
from surveyqa.operators import compare as C
from surveyqa.operators import skew
from surveyqa.plans.compare import export_report_tables
from surveyqa.sources.csv_sink import read_back_text
from surveyqa.sources.tables import REVISITS

HEADER = ["calc_household_id", "calc_l4_name", "How many people are there in this household?"]
T0 = dt.datetime(2026, 3, 20, 8, 0)


def test_exported_pivot_keeps_its_total_row(spark):
    folder = tempfile.mkdtemp(prefix="surveyqa-audit-")
    fixtures.submissions(spark).write.parquet(f"{folder}/submissions")
    fixtures.revisits(spark).write.parquet(f"{folder}/revisits")
    export_report_tables(spark, f"{folder}/submissions", f"{folder}/revisits", f"{folder}/out")
    columns = ["lga", "is_total", "total_submissions", "valid_submissions"]
    pivot = read_back_text(spark, f"{folder}/out/pivot", columns)
    assert sorted(tuple(r) for r in pivot.collect()) == [
        ("East", "false", "3", "2"), ("North", "false", "3", "2"), ("Total", "true", "6", "4")]


def test_nested_search_with_negated_parts(spark):
    few, yes = Condition("people", "lt", 5), Condition("nets_ok", "eq", "Yes")

    def found(*parts, **how):
        return sorted(r.row_id for r in fixtures.submissions(spark).where(Group(parts, **how).to_column()).collect())

    assert found(few, yes) == [1, 6]
    assert found(few, yes, negate=True) == [2, 3, 4, 5, 7, 8]  # rows with missing answers included
    assert found(Group((few, yes), "or", negate=True), Condition("household_id", "empty"), logic="or") == [2, 5, 6, 7]


def test_kinds_of_repeats(spark):
    kinds = {r.row_id: (r.first_row_id, r.kind, r.differs_in) for r in K.resolve_duplicates(fixtures.submissions(spark)).collect()}
    assert kinds == {3: (1, "conflict", ["nets_ok"]), 5: (4, "conflict", ["people", "nets_ok"])}


def test_one_typing_slip_is_repaired(spark):
    t = dt.datetime(2026, 3, 4)
    slips = ["h1 ", "2H", "H", "H12", "X9Z", "H5"]
    revisits = spark.createDataFrame([(i, s, 5, None, None, None, "no", "C3", t) for i, s in enumerate(slips)], REVISITS)
    out = C.repair_revisit_ids(fixtures.submissions(spark), revisits).collect()
    found = {s: sorted(r.candidate_id for r in out if r.household_id == s and r.candidate_id) for s in slips}
    assert found == {
        "h1 ": ["H1", "H2", "H3", "H4"], "2H": ["H2"], "H": ["H1", "H2", "H3", "H4"], "H12": ["H1", "H2"],
        "X9Z": [], "H5": ["H1", "H2", "H3", "H4"]}
    assert [(r.matches, r.is_best) for r in out if r.household_id == "X9Z"] == [(0, False)]
    assert [r.candidate_id for r in out if r.household_id == "H5" and r.is_best] == ["H1"]


def test_repair_keeps_missing_ids_apart_and_repeated_rows_together(spark):
    # Made-up ids; one form and one revisit come twice, and both tables have rows without an id.
    t = dt.datetime(2026, 3, 4)
    forms = fixtures.submissions(spark)
    forms = forms.union(forms)
    rows = [(1, "H5", 5, None, None, None, "no", "C3", t)] * 2 + [
        (2, None, 5, None, None, None, "no", "C3", t), (3, "", 5, None, None, None, "no", "C3", t)]
    out = C.repair_revisit_ids(forms, spark.createDataFrame(rows, REVISITS)).collect()
    assert sorted((r.revisit_row_id, r.candidate_id or "") for r in out) == [
        (1, "H1"), (1, "H2"), (1, "H3"), (1, "H4"), (3, "")]


def test_rows_without_a_match_are_left_out_before_a_join(spark, monkeypatch):
    many = spark.range(100_000).selectExpr("IF(id = 0, NULL, concat('H', id)) AS household_id")
    few = spark.createDataFrame([("H7",), ("H99999",), ("H7",), ("X",), (None,)], "wanted string")
    kept = [r.household_id for r in skew.possible_matches(many, "household_id", few, "wanted").collect()]
    assert {"H7", "H99999", None} <= set(kept) and len(kept) < 50
    monkeypatch.setattr(skew, "SLOTS", 1)  # with every slot taken, all rows pass
    assert skew.possible_matches(many, "household_id", few, "wanted").count() == 100_000


def test_an_id_sent_mostly_by_one_household_alerts_across_batches(spark):
    from surveyqa.streaming import alerts as SD

    forms = spark.range(3000).selectExpr(
        "id AS row_id", "IF(id % 3 = 0, '', concat('H', id)) AS household_id",
        "timestamp_ntz'2026-03-02 08:00:00' + make_dt_interval(0, 0, 0, id) AS submitted_at")
    early, late = forms.where("row_id < 1500"), forms.where("row_id >= 1500")
    firsts = SD.first_arrivals(early, None)
    later = SD.first_arrivals(late, firsts.select("household_id", "first_row_id"))
    assert later.where("NOT is_new").select("household_id", "first_row_id").collect() == [("", 0)]
    assert SD.duplicate_alerts(early, firsts).count() == 499 and SD.duplicate_alerts(late, later).count() == 500
