"""Declared schemas of the survey tables and readers that apply them.

Reading with a declared schema (instead of inferring one per file) keeps
every file of a table in agreement and lets Spark prune columns and push
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VILLAGE_FRAME = T.StructType(
    [
        T.StructField("row_id", T.LongType(), False),
        T.StructField("lga", T.StringType()),
        T.StructField("ward", T.StringType()),
        T.StructField("distribution_point", T.StringType()),
        T.StructField("village", T.StringType()),
        T.StructField("revisit_status", T.StringType()),
    ]
)

HOUSEHOLD_POINTS = T.StructType(
    [
        T.StructField("row_id", T.LongType(), False),
        T.StructField("lga", T.StringType()),
        T.StructField("ward", T.StringType()),
        T.StructField("village", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("point_revisit", T.StringType()),
        T.StructField("household_id", T.StringType()),
        T.StructField("head_name", T.StringType()),
    ]
)

SUBMISSIONS = T.StructType(
    [
        T.StructField("row_id", T.LongType(), False),
        T.StructField("submission_uuid", T.StringType(), False),
        T.StructField("household_id", T.StringType()),
        T.StructField("lga", T.StringType()),
        T.StructField("ward", T.StringType()),
        T.StructField("village", T.StringType()),
        T.StructField("enumerator_id", T.StringType()),
        T.StructField("interviewed_at", T.TimestampNTZType()),
        T.StructField("submitted_at", T.TimestampNTZType(), False),
        T.StructField("found", T.StringType()),
        T.StructField("present", T.StringType()),
        T.StructField("consent", T.StringType()),
        T.StructField("people", T.LongType()),
        T.StructField("sleeping_spaces", T.LongType()),
        T.StructField("nets_hung", T.LongType()),
        T.StructField("nets_not_hung", T.LongType()),
        T.StructField("nets_ok", T.StringType()),
        T.StructField("net_source", T.StringType()),
        T.StructField("gps_lat", T.DoubleType()),
        T.StructField("gps_lon", T.DoubleType()),
        T.StructField("comments", T.StringType()),
    ]
)

REVISITS = T.StructType(
    [
        T.StructField("row_id", T.LongType(), False),
        T.StructField("household_id", T.StringType()),
        T.StructField("people", T.LongType()),
        T.StructField("sleeping_spaces", T.DoubleType()),
        T.StructField("nets_hung", T.LongType()),
        T.StructField("nets_not_hung", T.LongType()),
        T.StructField("nets_ok", T.StringType()),
        T.StructField("checker_id", T.StringType()),
        T.StructField("revisited_at", T.TimestampNTZType(), False),
    ]
)

WORKBOOK_UPLOADS = T.StructType(
    [
        T.StructField("upload_id", T.LongType(), False),
        T.StructField("file_name", T.StringType(), False),
        T.StructField("uploaded_at", T.TimestampNTZType(), False),
        T.StructField("uploaded_by", T.StringType()),
        T.StructField("content", T.BinaryType(), False),
    ]
)

LGA_AREAS = T.StructType(
    [
        T.StructField("area_id", T.LongType(), False),
        T.StructField("lga", T.StringType(), False),
        T.StructField("min_lat", T.DoubleType(), False),
        T.StructField("max_lat", T.DoubleType(), False),
        T.StructField("min_lon", T.DoubleType(), False),
        T.StructField("max_lon", T.DoubleType(), False),
    ]
)

SCHEMAS = {
    "village_frame": VILLAGE_FRAME,
    "household_points": HOUSEHOLD_POINTS,
    "submissions": SUBMISSIONS,
    "revisits": REVISITS,
    "workbook_uploads": WORKBOOK_UPLOADS,
    "lga_areas": LGA_AREAS,
}


def _nullable(schema: T.StructType) -> T.StructType:
    # Parquet files may mark every column nullable; reading with a nullable
    # schema avoids a mismatch, and the promises above are still checked by
    # the tests.
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one survey table from ``tables_dir`` with its declared schema."""
    return spark.read.schema(_nullable(SCHEMAS[name])).parquet(table_path(tables_dir, name))


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read survey table ``name`` from an explicit file or folder path."""
    return spark.read.schema(_nullable(SCHEMAS[name])).parquet(path)


def read_stored_columns(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Like :func:`read_path`, but without the declared columns that the files lack,
    so that a check for required columns can find them missing."""
    stored = set(spark.read.parquet(path).columns)
    declared = _nullable(SCHEMAS[name])
    return spark.read.schema(T.StructType([f for f in declared.fields if f.name in stored])).parquet(path)
