"""Damaged workbooks, extreme numbers, missing columns, empty-text areas and keys heavy on both sides."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from surveyqa.functions.text import plain_number_text
from surveyqa.operators import cleaning, deployment, skew, tabulate
from surveyqa.plans.deployment import plan_deployment
from surveyqa.sources.csv_sink import export_csv, read_back_text


def workbook() -> bytes:
    """A made-up compressed workbook with two rows."""
    rows = "".join(
        f'<row r="{r}">' + "".join(f'<c r="{c}{r}" t="str"><v>{v}</v></c>' for c, v in zip("AB", row)) + "</row>"
        for r, row in enumerate([("calc_household_id", "enumerator"), ("a-1", "C3_1"), ("a-2", "C3_2")], 1))
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    office = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    package = "http://schemas.openxmlformats.org/package/2006/relationships"
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{office}"><sheets>'
                   '<sheet name="s" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{package}"><Relationship Id="rId1" '
                   f'Type="{office}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>{rows}</sheetData></worksheet>')
    return out.getvalue()


def test_numbers_print_without_exponent_and_read_back(spark):
    values = [1.2345678901234567e-5, 2.5e-21, 1e19, -3.25e-8, 123456789.125, 1e300, 1e-300, -1.5e18, 0.001, 7.0, -0.5]
    values += [m * 10.0**e for e in range(-300, 301, 25) for m in (1.7, -9.123456789012345)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for whole in (False, True):
        for x, text in df.select("x", plain_number_text("x", whole).alias("t")).collect():
            assert "E" not in text and float(text) == x


def test_stored_frame_without_columns_is_rejected_by_name(spark, tmp_path):
    frame = spark.createDataFrame(
        [(1, "A", "w", "v", "p", "NO")], "row_id long, lga string, ward string, village string, distribution_point string, revisit_status string")
    frame.drop("ward", "village").write.parquet(str(tmp_path / "frame"))
    with pytest.raises(deployment.FrameError, match="ward, village"):
        plan_deployment(spark, str(tmp_path / "frame"), str(tmp_path / "out"))


def test_frame_without_a_full_batch_gives_an_empty_schedule(spark, tmp_path):
    frame = spark.createDataFrame(
        [(1, "A", "w", "v", "p", "NO")], "row_id long, lga string, ward string, village string, distribution_point string, revisit_status string")
    frame.write.parquet(str(tmp_path / "frame"))
    assert plan_deployment(spark, str(tmp_path / "frame"), str(tmp_path / "out")).collect() == []


def test_empty_and_missing_areas_survive_csv(spark, tmp_path):
    rows = [("", 0.0001), (None, 2.0), ("Dolo", 1e-7)]
    df = spark.createDataFrame(rows, "lga string, x double")
    export_csv(df, str(tmp_path / "csv"), partition_by=["lga"])
    back = {(r.lga, r.x) for r in read_back_text(spark, str(tmp_path / "csv"), df.columns).collect()}
    assert back == {("", "0.0001"), (None, "2.0"), ("Dolo", "0.0000001")}


def test_small_groups_are_estimated_closely(spark):
    df = spark.range(0, 1000 * 15).select(
        (F.col("id") % 1000).cast("string").alias("lga"), F.concat(F.lit("h"), "id").alias("household_id"))
    estimates = cleaning.approx_households(df, ["lga"]).collect()
    assert len(estimates) == 1000 and all(abs(r.households_estimate - 15) <= 0.75 for r in estimates)


def test_unanswered_variable_has_a_total_of_zero(spark):
    df = spark.createDataFrame([(1, "h", "Yes", None)], "row_id long, household_id string, nets_ok string, net_source string")
    rows = tabulate.frequency_tables(df, ["nets_ok", "net_source"]).collect()
    assert {(r.variable, r.answer, r.frequency) for r in rows} == {
        ("nets_ok", "Yes", 1), ("nets_ok", "Total", 1), ("net_source", "Total", 0)}


def test_key_heavy_on_both_sides_is_cut_into_a_grid(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 10)
    left = spark.range(60).select(F.lit("x").alias("a"), F.col("id").alias("i"))
    right = spark.range(40).select(F.lit("x").alias("b"), F.col("id").alias("j"))
    own, other = F.lit(6), F.lit(4)
    cells = right.select(F.explode(skew._salts_for(F.col("j"), other, own, False)).alias("cell")).groupBy("cell").count()
    assert cells.agg(F.max("count")).first()[0] < 25
    joined = skew.salted_join(left, right, "a", "b", salt_from="i", small_salt_from="j", min_rows=10)
    assert joined.count() == joined.distinct().count() == 2400


def test_distinct_integers_are_exact_at_the_ends_of_their_range(spark):
    from surveyqa.operators.profile import profile_columns

    ends = [-(2**63), -(2**63) + 1, -65, -64, -1, 0, 1, 63, 64, 2**63 - 1]
    rows = [(v, v % 3, None) for v in ends + ends + list(range(1000, 1200))] + [(None, None, None)]
    df = spark.createDataFrame(rows, "wide long, `a small.one` int, nothing long")
    got = {r.column_name: r.distinct for r in profile_columns(df).collect()}
    assert got == {"wide": len(ends) + 200, "a small.one": 3, "nothing": 0}
