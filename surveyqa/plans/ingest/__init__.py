"""Workbook ingestion jobs: decode uploads, quarantine bad files, keep the
latest readable upload of every file name."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyqa.session import new_run_dir
from surveyqa.sources import workbook_table
from surveyqa.sources.tables import read_path, table_path


def update_workbook_table(spark: SparkSession, uploads_path: str, table_dir: str, buckets: int = 64) -> DataFrame:
    """Merge an upload log into the lasting table at ``table_dir``; the current rows.

    Only uploads that the table lacks are decoded, and only the buckets of
    their file names are rewritten.  A stopped merge can simply be repeated.
    """
    workbook_table.merge_uploads(spark, read_path(spark, uploads_path, "workbook_uploads"), table_dir, buckets)
    return workbook_table.table_rows(spark, table_dir)


def merge_reuploaded_workbooks_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge a folder's upload log into a new workbook table; the current rows."""
    return update_workbook_table(
        spark, table_path(tables_dir, "workbook_uploads"), new_run_dir(spark, "merge_reuploaded_workbooks")
    )
