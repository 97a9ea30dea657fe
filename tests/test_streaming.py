"""Streaming jobs on small made-up feeds, stopped and restarted between files."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from surveyqa.sources.tables import SUBMISSIONS
from surveyqa.streaming import alerts as SD
from surveyqa.streaming import coverage as SC

T0 = dt.datetime(2026, 3, 2, 8, 0)


def _forms(spark, rows):
    # (row_id, household_id, lga, interview day offset, arrival minutes); made up.
    full = [
        (rid, f"u{rid}", hh, lga, None, None, "C3_1", T0 + dt.timedelta(days=day),
         T0 + dt.timedelta(minutes=m), None, None, None, None, None, None, None, None, None, None, None, None)
        for rid, hh, lga, day, m in rows
    ]
    return spark.createDataFrame(full, SUBMISSIONS)


def _land(spark, landing, rows):
    _forms(spark, rows).coalesce(1).write.mode("append").parquet(landing)


def test_duplicate_alerts_across_batches_and_restarts(spark):
    root = tempfile.mkdtemp(prefix="surveyqa-stream-")
    landing, out, ckpt = (os.path.join(root, x) for x in ("landing", "out", "ckpt"))
    _land(spark, landing, [(1, "A", "North", 0, 1), (2, "B", "North", 0, 2), (3, "A", "North", 0, 3)])
    _land(spark, landing, [(5, None, "North", 0, 5), (4, "B", "North", 0, 4)])
    SD.start_duplicate_alerts(SC.read_submissions_stream(spark, landing), out, ckpt).awaitTermination()
    # Restart after new files land: earlier ids are remembered, nothing repeats.
    _land(spark, landing, [(6, "A", "East", 1, 6), (7, "C", "East", 1, 7), (8, None, "East", 1, 8)])
    SD.start_duplicate_alerts(SC.read_submissions_stream(spark, landing), out, ckpt).awaitTermination()
    got = sorted((r.row_id, r.household_id, r.first_row_id) for r in SD.alerts(spark, out).collect())
    assert got == [(3, "A", 1), (4, "B", 2), (6, "A", 1)]


def test_segments_cover_every_batch_once():
    for fan_in in (2, 3, 8):
        for batches in range(200):
            spans = [(end - fan_in**level, end) for level, end in SD.segments(batches, fan_in)]
            assert sorted(b for start, end in spans for b in range(start, end)) == list(range(batches))
            assert len(spans) <= (fan_in - 1) * 8


def test_alerts_over_many_merged_batches_equal_a_direct_count(spark, tmp_path, monkeypatch):
    landing, out, ckpt = (str(tmp_path / x) for x in ("landing", "out", "ckpt"))
    monkeypatch.setattr(SD, "LOOKUP_HOUSEHOLDS", 3)  # some batches look ids up, others join them all
    first, want, row = {}, [], 0
    for batch, households in enumerate(["AB", "A", "BCDEF", "", "CG", "AFGH", "HI"]):
        rows = []
        for hh in households + households[:1]:
            row += 1
            rows.append((row, hh, "North", 0, row))
            if first.setdefault(hh, row) != row:
                want.append((row, hh, first[hh]))
        _land(spark, landing, rows or [(1000 + batch, None, "North", 0, 1000 + batch)])
        SD.start_duplicate_alerts(SC.read_submissions_stream(spark, landing), out, ckpt, fan_in=2).awaitTermination()
    assert sorted((r.row_id, r.household_id, r.first_row_id) for r in SD.alerts(spark, out).collect()) == want
    assert SD.segments(7, 2) == [(0, 7), (1, 6), (2, 4)]
    assert os.path.isdir(f"{out}/first_arrivals/level=2/end=4")


def test_small_batches_skip_files_without_their_households(spark, tmp_path):
    stored = SD.FirstArrivals(spark, str(tmp_path / "firsts"))
    ids = spark.range(0, 40_000, 1, 8).selectExpr(
        "concat('HH-', sha2(string(id), 256)) household_id", "id first_row_id", "true is_new")
    stored.add(ids, 0)
    wanted = ids.where("first_row_id in (7, 12)")
    found = stored.known(wanted, 1)
    assert sorted(r.first_row_id for r in found.collect()) == [7, 12]
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    # Both rows lie in the first of eight files; the ranges of ids overlap, so only Bloom filters can tell.
    assert scan.metrics().apply("numOutputRows").value() == 5_000


def test_a_batch_that_begins_with_one_household_is_read_to_its_end(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(SD, "LOOKUP_HOUSEHOLDS", 3)
    stored = SD.FirstArrivals(spark, str(tmp_path / "firsts"))
    stored.add(spark.range(9).selectExpr("concat('H', id) household_id", "id first_row_id", "true is_new"), 0)
    batch = spark.range(0, 50, 1, 1).selectExpr("concat('H', greatest(id, 42) - 42) household_id")
    assert stored.known(batch, 1).count() == 9
    assert [r.household_id for r in stored.known(batch.limit(40), 1).collect()] == ["H0"]


def test_alerts_read_the_batch_once_and_skip_forms_sent_twice(spark, tmp_path):
    # Made-up forms: one arrives twice with the same row id, which is no duplicate of itself.
    rows = [(1, "A", "North", 0, 1), (2, "A", "North", 0, 2), (3, "B", "North", 0, 3), (4, "", "North", 0, 4)]
    _land(spark, str(tmp_path / "forms"), rows[:1] + rows)
    forms = spark.read.parquet(str(tmp_path / "forms"))
    known = spark.createDataFrame([("", 0)], "household_id string, first_row_id long")
    firsts = SD.FirstArrivals(spark, str(tmp_path / "firsts")).add(SD.first_arrivals(forms, known), 0)
    found = SD.duplicate_alerts(forms, firsts)
    assert sorted((r.row_id, r.first_row_id) for r in found.collect()) == [(2, 1), (4, 0)]
    scans = found._jdf.queryExecution().optimizedPlan().collectLeaves().mkString("\n").splitlines()
    assert sum("submitted_at" in scan for scan in scans) == 1


def test_running_coverage_counts_late_forms_on_their_day(spark):
    root = tempfile.mkdtemp(prefix="surveyqa-stream-")
    landing, out, ckpt = (os.path.join(root, x) for x in ("landing", "out", "ckpt"))
    _land(spark, landing, [(1, "A", "North", 0, 1), (2, "A", "North", 0, 2), (3, None, None, 1, 3)])
    for q in SC.start_coverage_by_lga_day(SC.read_submissions_stream(spark, landing), out, ckpt):
        q.awaitTermination()
    # A form interviewed on day 0 arrives a month later, after a restart.
    _land(spark, landing, [(4, "B", "North", 0, 60 * 24 * 30), (5, "A", "North", 0, 60 * 24 * 30 + 1)])
    for q in SC.start_coverage_by_lga_day(SC.read_submissions_stream(spark, landing), out, ckpt):
        q.awaitTermination()
    got = sorted(
        ((str(r.interview_date), r.lga, r.submissions, r.households) for r in SC.coverage_by_lga_day(spark, out).collect()),
        key=str,
    )
    assert got == [("2026-03-02", "North", 4, 2), ("2026-03-03", None, 1, 0)]


def test_daily_agreement_stream_equals_batch_after_restart(spark):
    from pyspark.sql import functions as F

    from surveyqa.operators import compare as C
    from surveyqa.sources.tables import REVISITS
    from surveyqa.streaming import agreement as SA

    root = tempfile.mkdtemp(prefix="surveyqa-stream-")
    main = _forms(spark, [(1, "A", "N", 0, 1), (2, "A", "N", 0, 2), (3, None, "N", 0, 3), (4, "B", "N", 0, 4)])
    main = main.withColumn("people", F.lit(3).cast("long")).withColumn("nets_ok", F.lit("Yes"))

    def revisit(rid, hh, people, ok, day):
        return (rid, hh, people, None, None, None, ok, "C3", T0 + dt.timedelta(days=day))

    first = [revisit(1, "A", 3, " yes", 2), revisit(2, None, 4, "Yes", 2)]
    second = [revisit(3, "B", 3, "No", 3), revisit(4, "A", None, "YES", 3)]
    landing, out = os.path.join(root, "landing"), os.path.join(root, "out")
    counts = SA.store_main_counts(spark, main, spark.createDataFrame([], REVISITS), os.path.join(root, "counts"))
    for rows in (first, second):
        spark.createDataFrame(rows, REVISITS).coalesce(1).write.mode("append").parquet(landing)
        SA.start_daily_agreement(
            SA.read_revisits_stream(spark, landing), counts, main, out, os.path.join(root, "ckpt")
        ).awaitTermination()
    got = sorted(tuple(r) for r in SA.agreement_by_day(spark, out).select("revisit_date", "pairs", "matches").collect())
    rev = spark.createDataFrame(first + second, REVISITS).withColumn("revisit_date", F.to_date("revisited_at"))
    batch = C.pooled_by_group(C.agreement_by_group(main, rev, revisit_groups=["revisit_date"]), ["revisit_date"], 96)
    want = sorted(tuple(r) for r in batch.select("revisit_date", "pairs", "matches").collect())
    assert got == want and len(got) == 2
