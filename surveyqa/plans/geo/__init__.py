"""Map reports and the map-layer job over a folder of survey tables.

Area reports default to the busiest LGA of ``household_points`` (most rows,
ties by name) and all of its wards.  The ``.sql`` files beside this module
state the same results in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from surveyqa.plans.common import BUSIEST, Busiest, busiest, read_sql
from surveyqa.session import new_run_dir
from surveyqa.sources.csv_sink import write_folders
from surveyqa.sources.tables import HOUSEHOLD_POINTS, read_path, read_table, table_path

MARKER_COLUMNS = [
    "row_id", "lga", "ward", "village", "lat", "lon", "household_id", "head_name", "point_revisit",
    "color", "directions_url",
]


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "household_points")


def _area(points: DataFrame, lga: str | Column | Busiest | None) -> str | Column | None:
    return busiest(points, "lga") if lga is BUSIEST else lga


def reference_sql(name: str) -> str:
    return read_sql(__file__, name)
