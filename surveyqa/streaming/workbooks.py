"""Incremental workbook ingestion: decode uploads as they arrive.

The upload log is read as a stream.  A log row delivered twice is dropped by
streaming deduplication on ``upload_id`` (its state is one small key per
upload); each new upload is decoded on the executors and its records — sheet
rows, and one status or quarantine record per upload — go to a file sink
partitioned by record kind.  The sink commits each micro-batch once, and the
checkpoint records which log files were consumed, so a restart resumes after
the last committed batch without losing or repeating a row and quarantines
each bad upload once.

The current table keeps, per file name, only the rows of its latest
readable upload (:func:`current_rows`): a re-upload replaces a name's rows
as soon as it is committed, while the stored records stay append-only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from surveyqa.sources import workbooks as W
from surveyqa.sources.tables import WORKBOOK_UPLOADS
from surveyqa.streaming.landing import read_landing


def read_uploads_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """Upload log rows arriving as Parquet files in ``landing_dir``, oldest first."""
    return read_landing(spark, landing_dir, WORKBOOK_UPLOADS, files_per_batch)


def start_ingest(stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Decode arriving uploads into ``out_dir`` (records partitioned by kind)."""
    decoded = W.decode_uploads(stream)
    writer = (
        decoded.writeStream.outputMode("append")
        .format("parquet")
        .partitionBy("kind")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def decoded_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """All committed records of the ingest stream."""
    return spark.read.schema(W.DECODED_SCHEMA).parquet(out_dir)


def current_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows of each file name's latest readable upload, as committed so far."""
    records = decoded_records(spark, out_dir)
    return W.latest_rows(W.decoded_rows(records), W.upload_status(records)).select(*W.ROW_COLUMNS)


def quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Uploads that could not be used, with the reason."""
    return W.quarantined(decoded_records(spark, out_dir))
