"""A lasting table of workbook submissions that takes new uploads bucket by bucket.

Every file name belongs to one bucket.  A merge decodes only uploads that the
table has not seen, rewrites the buckets that these belong to and leaves all
others alone.  Below the table's folder lie

* ``decoded/run=…`` — the new uploads of each merge as they were decoded;
* ``records/run=…/bucket=…`` — the buckets that the merge rewrote;
* ``log`` — one row per rewritten bucket, naming the run that holds it now.

The log file of a merge is written last and in one piece.  A merge that stops
before it has changed nothing and can be repeated; readers always see a
finished merge.  Older versions of a bucket stay on disk until somebody removes
the folders that :func:`superseded_buckets` lists.  One merge may run at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveyqa.sources import workbooks as W

_LOG_SCHEMA = "version long, run string, bucket int, buckets int"
_BUCKETED_SCHEMA = T.StructType([*W.DECODED_SCHEMA.fields, T.StructField("bucket", T.IntegerType())])


def _log(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table's log; empty before the first merge."""
    try:
        return spark.read.schema(_LOG_SCHEMA).parquet(f"{table_dir}/log")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _LOG_SCHEMA)


def _newest(log: DataFrame) -> dict[int, tuple]:
    """Each bucket's newest log row: at most one per bucket comes to the Spark driver."""
    newest = log.groupBy("bucket").agg(F.max(F.struct("version", "run", "buckets")).alias("at"))
    return {r["bucket"]: r["at"] for r in newest.collect()}


def _read_buckets(spark: SparkSession, table_dir: str, newest: dict[int, tuple]) -> DataFrame:
    """The records of these buckets, read from their own folders only."""
    if not newest:
        return spark.createDataFrame([], W.DECODED_SCHEMA)
    folders = [f"{table_dir}/records/run={at['run']}/bucket={bucket}" for bucket, at in sorted(newest.items())]
    return spark.read.schema(W.DECODED_SCHEMA).parquet(*folders)


def _write_buckets(records: DataFrame, path: str, buckets: int) -> None:
    """Write records by bucket; adaptive execution splits large buckets and joins small ones."""
    of_name = F.pmod(F.xxhash64("file_name"), F.lit(buckets)).cast("int")
    records.withColumn("bucket", of_name).hint("rebalance", F.col("bucket")).write.partitionBy("bucket").parquet(path)


def merge_uploads(spark: SparkSession, uploads: DataFrame, table_dir: str, buckets: int = 64) -> list[int]:
    """Merge an upload log into the table; returns the buckets that were rewritten.

    For each file name only the rows of its latest readable upload remain;
    a later unreadable upload is quarantined and displaces nothing.  Uploads
    whose ``upload_id`` the table already has are skipped, so repeating a merge
    rewrites nothing.  ``buckets`` counts for the first merge and then stays.
    """
    log = _log(spark, table_dir)
    newest = _newest(log)
    version = max((at["version"] for at in newest.values()), default=0) + 1
    buckets = next((at["buckets"] for at in newest.values()), buckets)
    run = uuid.uuid4().hex

    seen = W.upload_status(_read_buckets(spark, table_dir, newest)).select("upload_id")
    decoded_dir = f"{table_dir}/decoded/run={run}"
    _write_buckets(W.decode_uploads(uploads.join(seen, "upload_id", "left_anti")), decoded_dir, buckets)
    # An explicit schema also reads the folder of a merge without new uploads.
    decoded = spark.read.schema(_BUCKETED_SCHEMA).parquet(decoded_dir)
    touched = sorted(r["bucket"] for r in decoded.select("bucket").distinct().collect())
    if not touched:
        return []

    earlier = _read_buckets(spark, table_dir, {b: newest[b] for b in touched if b in newest})
    records = decoded.drop("bucket").unionByName(earlier)
    outcomes = records.where(F.col("kind") != "row")
    rows = W.latest_rows(records.where(F.col("kind") == "row"), W.upload_status(outcomes))
    _write_buckets(outcomes.unionByName(rows), f"{table_dir}/records/run={run}", buckets)
    entries = [(version, run, bucket, buckets) for bucket in touched]
    spark.createDataFrame(entries, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{table_dir}/log")
    return touched


def table_records(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table's current records: sheet rows, and one outcome per upload."""
    return _read_buckets(spark, table_dir, _newest(_log(spark, table_dir)))


def table_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """The rows of every file name's latest readable upload."""
    return W.decoded_rows(table_records(spark, table_dir))


def superseded_buckets(spark: SparkSession, table_dir: str) -> DataFrame:
    """``run, bucket, folder`` of bucket versions that a later merge replaced."""
    log = _log(spark, table_dir)
    newest = log.groupBy("bucket").agg(F.max("version").alias("version"))
    folder = F.concat(F.lit(f"{table_dir}/records/run="), "run", F.lit("/bucket="), "bucket")
    return log.join(newest, ["bucket", "version"], "left_anti").select("run", "bucket", folder.alias("folder"))
