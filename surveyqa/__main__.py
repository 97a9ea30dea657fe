"""Command line for the batch jobs, for use with ``spark-submit`` or ``python -m``.

Examples::

    python -m surveyqa plan-deployment frame.parquet out/ --start-date 2026-03-02
    python -m surveyqa compare-revisits submissions.parquet revisits.parquet out/ --lga Dolo
    python -m surveyqa ingest-workbooks uploads.parquet out/
"""

from __future__ import annotations

import argparse
import datetime as dt
from pathlib import Path

from surveyqa.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="surveyqa", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="job", required=True)

    s = sub.add_parser("plan-deployment", help="validate a village frame and write the team schedule")
    s.add_argument("frame"), s.add_argument("out")
    s.add_argument("--start-date", type=dt.date.fromisoformat, required=True)
    s.add_argument("--sup-per-lga", type=int, default=2)
    s.add_argument("--enum-per-sup", type=int, default=4)
    s.add_argument("--survey-days", type=int, default=20)
    s.add_argument("--households-per-village", type=int, default=20)
    s.add_argument("--villages-per-day", type=int, default=4)

    s = sub.add_parser("plan-from-workbooks", help="plan from folders of .xlsx village frames and household lists")
    s.add_argument("frames"), s.add_argument("households"), s.add_argument("out")
    s.add_argument("--start-date", type=dt.date.fromisoformat, required=True)
    s.add_argument("--survey-days", type=int, default=20)

    s = sub.add_parser("compare-workbooks", help="score re-interviews, both surveys as folders of .xlsx workbooks")
    s.add_argument("submissions"), s.add_argument("revisits"), s.add_argument("out")
    s.add_argument("--threshold", type=float, default=96.0)

    s = sub.add_parser("compare-revisits", help="score re-interviews against the main survey")
    s.add_argument("submissions"), s.add_argument("revisits"), s.add_argument("out")
    s.add_argument("--lga"), s.add_argument("--threshold", type=float, default=96.0)

    s = sub.add_parser("clean-submissions", help="label and flag submissions, write coverage counts")
    s.add_argument("submissions"), s.add_argument("out")

    s = sub.add_parser("export-csv", help="export cleaned submissions as CSV, one folder per LGA")
    s.add_argument("submissions"), s.add_argument("out")

    s = sub.add_parser("tabulate", help="frequency tables of every categorical answer")
    s.add_argument("submissions"), s.add_argument("out")

    s = sub.add_parser("map-layer", help="household markers, area centres and grid clusters")
    s.add_argument("points"), s.add_argument("out")
    s.add_argument("--cell-degrees", type=float, default=0.01)

    s = sub.add_parser("ingest-workbooks", help="decode an upload log of .xlsx workbooks")
    s.add_argument("uploads"), s.add_argument("out")
    s.add_argument("--folder", action="store_true", help="the input is a folder of .xlsx files")

    s = sub.add_parser("merge-workbooks", help="keep each file name's latest readable upload")
    s.add_argument("uploads"), s.add_argument("out"), s.add_argument("--previous")

    s = sub.add_parser("update-workbooks", help="merge an upload log into a lasting table, rewriting only what changed")
    s.add_argument("uploads"), s.add_argument("table")

    s = sub.add_parser("search", help="export the submissions found by a search saved as JSON")
    s.add_argument("submissions"), s.add_argument("search", type=Path), s.add_argument("out")
    s.add_argument("--lga")

    s = sub.add_parser("narrow-types", help="store a submissions table in smaller types")
    s.add_argument("submissions"), s.add_argument("out"), s.add_argument("--floats", action="store_true")
    return p


def main(argv: list[str] | None = None) -> None:
    a = _parser().parse_args(argv)
    spark = build_session(app_name=f"surveyqa-{a.job}")
    if a.job == "plan-deployment":
        from surveyqa.plans.deployment import plan_deployment

        plan_deployment(spark, a.frame, a.out, a.start_date, a.sup_per_lga, a.enum_per_sup, a.survey_days,
                        a.households_per_village, a.villages_per_day)
    elif a.job == "plan-from-workbooks":
        from surveyqa.operators.deployment import TeamPlan
        from surveyqa.plans.deployment import plan_from_workbooks
        from surveyqa.sources.workbooks import read_workbook_folder

        plan_from_workbooks(read_workbook_folder(spark, a.frames), read_workbook_folder(spark, a.households), a.out,
                            TeamPlan(start_date=a.start_date, survey_days=a.survey_days))
    elif a.job == "compare-workbooks":
        from surveyqa.plans.compare import compare_workbooks
        from surveyqa.sources.workbooks import read_workbook_folder

        compare_workbooks(read_workbook_folder(spark, a.submissions), read_workbook_folder(spark, a.revisits), a.out,
                          a.threshold)
    elif a.job == "compare-revisits":
        from surveyqa.plans.compare import compare_revisits

        compare_revisits(spark, a.submissions, a.revisits, a.out, a.lga, a.threshold)
    elif a.job == "clean-submissions":
        from surveyqa.plans.cleaning import clean_submissions

        clean_submissions(spark, a.submissions, a.out)
    elif a.job == "export-csv":
        from surveyqa.plans.cleaning import export_cleaned_csv

        export_cleaned_csv(spark, a.submissions, a.out)
    elif a.job == "tabulate":
        from surveyqa.plans.tabulate import tabulate_submissions

        tabulate_submissions(spark, a.submissions, a.out)
    elif a.job == "map-layer":
        from surveyqa.plans.geo import household_map_layer

        household_map_layer(spark, a.points, a.out, a.cell_degrees)
    elif a.job == "ingest-workbooks":
        from surveyqa.plans.ingest import ingest_workbook_folder, ingest_workbooks

        (ingest_workbook_folder if a.folder else ingest_workbooks)(spark, a.uploads, a.out)
    elif a.job == "merge-workbooks":
        from surveyqa.plans.ingest import merge_reuploaded_workbooks

        merge_reuploaded_workbooks(spark, a.uploads, a.out, a.previous)
    elif a.job == "update-workbooks":
        from surveyqa.plans.ingest import update_workbook_table

        update_workbook_table(spark, a.uploads, a.table)
    elif a.job == "search":
        from surveyqa.plans.cleaning import export_search_results

        export_search_results(spark, a.submissions, a.out, a.search.read_text(), a.lga)
    elif a.job == "narrow-types":
        from surveyqa.plans.profile import narrow_types

        narrow_types(spark, a.submissions, a.out, a.floats)


if __name__ == "__main__":
    main()
