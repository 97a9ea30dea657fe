"""CSV export that keeps every value: outer spaces, quotes, line breaks, nulls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveyqa.functions.text import plain_number_text

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Writer and reader options that make a round trip lossless: RFC 4180
# quoting (a quote inside a value is doubled), no trimming of outer white
# space, empty text written quoted so it stays distinct from a missing value,
# and records that may span lines.
_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
}
_WRITE = {**_COMMON, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
_READ = {
    **_COMMON,
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # An unquoted empty field is a missing value and a quoted one is empty
    # text; a sentinel null marker keeps the reader from merging the two.
    "nullValue": "\u0000",
    "emptyValue": "",
    "mode": "FAILFAST",
}


def write_folders(df: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    """A writer with one folder per value of the given columns, which stay in the files.

    The folders are named by copies of the columns, because a folder name
    cannot tell an empty text from a missing one.  Rows are first brought
    together by folder in pieces of even size, so the number of files follows
    the data and a large folder is written by several tasks.
    """
    names = [f"{c}_folder" for c in partition_by]
    copies = {n: F.when(F.col(c) == "", "(empty)").otherwise(F.col(c)) for n, c in zip(names, partition_by)}
    return df.withColumns(copies).hint("rebalance", *names).write.partitionBy(*names)


def export_csv(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    """Write ``df`` as CSV files with a header row, one folder per partition value.

    A missing partition value gets a folder of its own.  Numbers are written
    without an exponent.
    """
    numbers = {c: plain_number_text(F.col(c), keep_fraction=True) for c, kind in df.dtypes if kind in ("double", "float")}
    df = df.withColumns(numbers) if numbers else df
    writer = write_folders(df, partition_by) if partition_by else df.write
    writer.mode("errorifexists").options(**_WRITE).csv(path)


def read_back_text(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
) -> DataFrame:
    """Read an exported folder with every column as text, in ``columns`` order."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    df = spark.read.options(**_READ).schema(schema).csv(path)
    return df.select(*[F.col(c) for c in columns])
