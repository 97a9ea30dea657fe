"""Prepare a text corpus for model training, stage by stage.

Every stage works on what the stage before it kept; its result is written as
Parquet and read again, so a failure never repeats finished stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surveyqa.llm import compression_quality, merge_pieces, near_duplicates, quality_cascade, source_mixing
from surveyqa.llm.workers import read_documents, save


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a text rule rejects."""
    return quality_cascade.keep_good_documents(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that look like labelled bad text.

    The classifier learns from the unfiltered documents: few bad ones are left
    in ``docs``.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = compression_quality.fit_quality(read_documents(spark, sf_dir), labels)
    return compression_quality.keep_good_quality(docs, model)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return near_duplicates.keep_one_of_each(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    return source_mixing.mix_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text; the ids and the text decoded from them replace it."""
    encoded = merge_pieces.encode_documents(docs, decoded="decoded")
    return encoded.drop("text")


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("SimHash near-dedup", near_dedup),
    ("mixing sources to target weights", source_mix),
    ("SentencePiece encoding and decoding", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), "corpus")
    return docs
