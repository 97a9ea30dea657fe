"""Tables that arrive as Parquet files in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_landing(spark: SparkSession, landing_dir: str, schema: T.StructType, files_per_batch: int | None) -> DataFrame:
    """The files of ``landing_dir`` as a stream, oldest first.

    ``files_per_batch`` bounds a micro-batch; ``None`` takes all files that are there.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)
