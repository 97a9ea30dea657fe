"""Cleaning and coverage reports over a folder of survey tables.

Reports that can show one LGA take it as ``lga``; without it they keep all.
The ``.sql`` files beside this module state the same results in plain SQL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyqa.functions.predicates import Condition, Group
from surveyqa.functions.saved_search import parse_search
from surveyqa.operators import cleaning as K
from surveyqa.plans.common import busiest, read_sql
from surveyqa.session import new_run_dir
from surveyqa.sources.csv_sink import export_csv, read_back_text
from surveyqa.sources.tables import read_path, read_table, table_path

def _submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "submissions")


def filter_lga_report(spark: SparkSession, tables_dir: str, lga: str | Column | None = None) -> DataFrame:
    """Submissions of one LGA (exact spelling), or all."""
    df = _submissions(spark, tables_dir)
    return K.filter_lga(df, lga).select("row_id", "household_id", "lga")


def village_label_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every submission's ``LGA village`` label."""
    return K.village_label(_submissions(spark, tables_dir)).select("row_id", "village_label")


def flag_duplicates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every submission with its repeated-household flag."""
    return K.flag_duplicates(_submissions(spark, tables_dir)).select("row_id", "household_id", "is_duplicate")


def duplicates_only_report(
    spark: SparkSession, tables_dir: str, lga: str | Column | None = None
) -> DataFrame:
    """Flagged submissions of one LGA or all, first occurrences included."""
    df = _submissions(spark, tables_dir)
    return K.duplicates_only(df, lga).select("row_id", "household_id", "lga")


def first_per_household_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest submission of every household id."""
    return K.first_per_household(_submissions(spark, tables_dir)).select("row_id", "household_id")


def sort_by_household_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every submission with its position in household order."""
    df = _submissions(spark, tables_dir).select("row_id", "household_id")
    return K.sort_by_household(df).select("row_id", "household_id", "position")


def preview_rows_report(
    spark: SparkSession, tables_dir: str, lga: str | Column | None = None, n: int = 100_000
) -> DataFrame:
    """The first ``n`` submissions of one LGA, or of all, in household order."""
    df = _submissions(spark, tables_dir)
    rows = df.select("row_id", "household_id", "lga")
    return K.preview_rows(rows, lga, n).select("row_id", "household_id", "position")


def coverage_counts_report(
    spark: SparkSession, tables_dir: str, lga: str | Column | None = None
) -> DataFrame:
    """Total, valid and duplicate counts of one LGA, or of all."""
    df = _submissions(spark, tables_dir)
    return K.coverage_counts(df, lga)


def eligible_interviews_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interviews that were found, attended and consented."""
    return K.eligible_interviews(_submissions(spark, tables_dir)).select("row_id", "found", "present", "consent")


# An example of ad hoc criteria a reviewer would apply to the cleaned table:
# implausible household sizes, missing ids, a village name fragment, and
# answers typed with a leading space.
REVIEW_CONDITIONS = [
    Condition("people", "gt", 20),
    Condition("household_id", "empty"),
    Condition("village", "contains", "ka", ignore_case=True),
    Condition("nets_ok", "starts_with", " "),
]


def criteria_filter_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submissions meeting any of the review conditions."""
    df = K.criteria_filter(_submissions(spark, tables_dir), REVIEW_CONDITIONS, logic="or")
    return df.select("row_id", "people", "household_id", "village", "nets_ok")


def coverage_by_lga_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage counts per LGA as written on the forms."""
    return K.coverage_by(_submissions(spark, tables_dir), ["lga"])


def coverage_by_enumerator_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage counts and first/last interview per enumerator."""
    df = _submissions(spark, tables_dir)
    return df.groupBy("enumerator_id").agg(
        *K.coverage_aggs(),
        F.min("interviewed_at").alias("first_interview"),
        F.max("interviewed_at").alias("last_interview"),
    )


def duplicate_groups_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per repeated household id."""
    return K.duplicate_groups(_submissions(spark, tables_dir))


def daily_progress_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per interview day and LGA: submissions, households, eligible interviews."""
    return K.daily_progress(_submissions(spark, tables_dir))


def approx_households_by_lga_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct households per LGA as written, for dashboards."""
    return K.approx_households(_submissions(spark, tables_dir), ["lga"])


def late_arrivals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forms received a day or more, and over ten days, after the interview."""
    return K.late_arrivals(_submissions(spark, tables_dir))


def id_spelling_clashes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Household ids differing only in case or outer spaces."""
    return K.id_spelling_clashes(_submissions(spark, tables_dir))


def enumerator_daily_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forms, villages and households per enumerator and day."""
    return K.enumerator_daily_load(_submissions(spark, tables_dir))


def clean_submissions(
    spark: SparkSession, submissions_path: str, out_dir: str, lga: str | Column | None = None
) -> DataFrame:
    """The cleaning job: label, flag, write the cleaned table and coverage counts.

    With ``lga`` only its rows are written; flags are set over the whole table first.

    ``out_dir/cleaned`` holds every row with ``is_duplicate`` first, sorted by
    household id (missing last) then row id; ``out_dir/coverage`` holds the
    total, valid and duplicate counts.  Returns the cleaned table read back.
    """
    df = read_path(spark, submissions_path, "submissions")
    cleaned = K.clean_submissions(df, lga=lga, in_order=True)
    cleaned.write.mode("errorifexists").parquet(f"{out_dir}/cleaned")
    stored = spark.read.parquet(f"{out_dir}/cleaned")
    K.coverage_counts(stored).write.mode("errorifexists").parquet(f"{out_dir}/coverage")
    return stored


def clean_submissions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the cleaning job on a folder of tables into a fresh run folder."""
    out = clean_submissions(spark, table_path(tables_dir, "submissions"), new_run_dir(spark, "clean_submissions"))
    return out.select("row_id", "household_id", "lga", "village", "village_label", "is_duplicate")


def export_cleaned_csv(
    spark: SparkSession, submissions_path: str, out_dir: str, lga: str | Column | None = None
) -> DataFrame:
    """Write the cleaned submissions (of one LGA, or all) as CSV, one folder per LGA; return the text read back."""
    cleaned = K.filter_lga(K.clean_submissions(read_path(spark, submissions_path, "submissions")), lga)
    export_csv(cleaned, out_dir, partition_by=["lga"])
    return read_back_text(spark, out_dir, cleaned.columns)


def export_cleaned_csv_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export a folder's cleaned submissions to a fresh run folder and read them back."""
    out = export_cleaned_csv(spark, table_path(tables_dir, "submissions"), new_run_dir(spark, "export_cleaned_csv"))
    return out.select(*_id_first(out))


def _id_first(df: DataFrame) -> list[str]:
    first = ["row_id", "is_duplicate", "village_label"]
    return first + [c for c in df.columns if c not in first]


# Unusual households or nets not in use, among forms with an id and full consent.
FOLLOW_UP_SEARCH = Group(
    (
        Group((Condition("people", "between", (1, 8), negate=True),
               Condition("nets_ok", "contains", "yes", ignore_case=True, negate=True)), "or"),
        Group((Condition("consent", "contains", "no", ignore_case=True), Condition("household_id", "empty")), "or",
              negate=True),
    ),
)


def export_search_results(
    spark: SparkSession, submissions_path: str, out_dir: str, search: Condition | Group | str,
    lga: str | Column | None = None,
) -> DataFrame:
    """Export the cleaned submissions that a nested search finds, as CSV; return the text read back.

    ``search`` may also be the JSON text of a saved search.

    Duplicate flags are set over the whole table before the LGA and the search apply.
    """
    cleaned = K.clean_submissions(read_path(spark, submissions_path, "submissions"))
    if isinstance(search, str):
        search = parse_search(search, cleaned.schema)
    hits = K.filter_lga(cleaned, lga).where(search.to_column())
    export_csv(hits, out_dir)
    return read_back_text(spark, out_dir, cleaned.columns)


def export_search_results_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forms to follow up in the LGA with the most submissions, as exported."""
    out = export_search_results(
        spark, table_path(tables_dir, "submissions"), new_run_dir(spark, "export_search_results"),
        FOLLOW_UP_SEARCH, busiest(_submissions(spark, tables_dir)))
    return out.select(*_id_first(out))


# Large households, or fairly large ones with few nets, whose nets are not in use and lack a comment.
CROWDED_HOUSEHOLDS = """
{"logic": "AND", "criteria": [
    {"logic": "OR", "criteria": [
        {"data": "people", "condition": ">", "value": ["12"]},
        {"logic": "AND", "criteria": [
            {"data": "people", "condition": "between", "value": ["7", "12"]},
            {"data": "nets_hung", "condition": "<", "value": ["2"]}]}]},
    {"data": "nets_ok", "condition": "!starts", "value": ["yes"]},
    {"data": "comments", "condition": "null"},
    {"data": "submitted_at", "condition": ">=", "value": ["2026-03-04T00:00:00"]}]}
"""


def saved_search_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crowded households whose nets need a second look, found by a saved search."""
    forms = _submissions(spark, tables_dir)
    return forms.where(parse_search(CROWDED_HOUSEHOLDS, forms.schema).to_column()).select(
        "row_id", "household_id", "lga", "enumerator_id", "people", "nets_hung", "nets_ok", "submitted_at")


def resolve_duplicates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every repeat of a household's first form: resent, same answers, or a conflict."""
    return K.resolve_duplicates(_submissions(spark, tables_dir))


def household_sketches(spark: SparkSession, submissions_path: str, out_dir: str) -> DataFrame:
    """Store a sketch of the households of every interview day and LGA, one folder per day.

    Forms without an interview time get a folder of their own.
    """
    days = read_path(spark, submissions_path, "submissions").withColumn("day", F.to_date("interviewed_at"))
    K.household_sketches(days, ["day", "lga"]).write.mode("errorifexists").partitionBy("day").parquet(out_dir)
    return spark.read.parquet(out_dir)


def households_in_period(sketches: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Forms and estimated households per LGA from one day to another, from stored sketches alone."""
    return K.estimated_households(sketches.where(F.col("day").between(F.lit(first), F.lit(last))), ["lga"])


def reference_sql(name: str) -> str:
    return read_sql(__file__, name)
