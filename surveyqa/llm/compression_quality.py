"""Text quality from compression: which labelled text helps to compress a document?

Two zstandard dictionaries are cut from labelled good and bad text.  A document
is compressed with each, in short pieces so that the dictionary counts along the
whole text.  The difference of the two sizes, per byte, is calibrated to a
probability on labelled documents that are in neither dictionary.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyqa.llm.workers import held_out, keep_rows, read_documents, ship_package, slices, text_bytes

LEVEL = 6
PIECE = 1024  # bytes compressed at a time
EXCERPT = 512  # characters of one dictionary excerpt
EXCERPTS = 8  # excerpts from one document, spread over its length
DICTIONARY = 1 << 18  # bytes of each dictionary
THRESHOLD = 0.3  # a document with this score or more counts as good
PRIOR_BYTES = 50  # short texts are drawn towards the usual gain of good text


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    usual: float  # usual gain per byte of good text
    slope: float
    offset: float


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(
        level=LEVEL, dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False)


def _gains(texts: list[bytes | None], model: QualityModel) -> list[float]:
    """Bytes saved per byte by the good dictionary rather than the bad one."""
    good, bad = _compressor(model.good), _compressor(model.bad)
    gains = []
    for text in texts:
        text = text or b""
        saved = 0
        for start in range(0, len(text), PIECE):
            piece = text[start : start + PIECE]
            saved += len(bad.compress(piece)) - len(good.compress(piece))
        gains.append((saved + PRIOR_BYTES * model.usual) / (len(text) + PRIOR_BYTES))
    return gains


def scores(texts: list[bytes | None], model: QualityModel) -> list[float]:
    """Probability of good quality for UTF-8 texts; None counts as empty."""
    return [1 / (1 + math.exp(-max(-30.0, min(30.0, model.slope * gain + model.offset))))
            for gain in _gains(texts, model)]


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a one-feature logistic regression, lightly regularised."""
    centre, spread = x.mean(), x.std() or 1.0
    design = np.stack([(x - centre) / spread, np.ones_like(x)], axis=1)
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (y - p) - 0.1 * weights
        curvature = (design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        weights += np.linalg.solve(curvature, gradient)
    return float(weights[0] / spread), float(weights[1] - weights[0] * centre / spread)


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = 1500) -> QualityModel:
    """Learn from at most ``per_label`` good and as many bad documents.

    Only ids outside the held-out fifth teach; among them the ids with the
    smallest hashes are taken.  Two thirds give the dictionaries (a bounded
    number of excerpts each), the rest calibrate.  Rows without an id, text or
    label are passed over.  If one label is missing, every score is 1 or 0
    near the label that exists; without labels it is 0.5.
    """
    spark = docs.sparkSession
    ship_package(spark)
    usable = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id").agg(F.max("quality").alias("quality"))
        .withColumn("draw", F.xxhash64("doc_id"))
    )
    chosen = usable.where("quality = 1").orderBy("draw").limit(per_label).unionByName(
        usable.where("quality = 0").orderBy("draw").limit(per_label))
    taught = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    step = F.greatest(F.lit(1), F.floor(F.length("text") / EXCERPTS))
    excerpts = F.transform(
        F.sequence(F.lit(0), F.lit(EXCERPTS - 1)),
        lambda i: F.substring(F.col("text"), (i * step + 1).cast("int"), F.least(step, F.lit(EXCERPT)).cast("int")))
    for_dictionary = F.pmod(F.col("draw"), F.lit(3)) > 0
    rows = taught.where(for_dictionary).select("doc_id", "quality", F.concat_ws("\n", excerpts).alias("text")).collect()
    rows.sort(key=lambda r: (r.doc_id, r.text))

    def dictionary(label: int) -> bytes:
        text = "\n".join(r.text for r in rows if r.quality == label).encode()
        if len(text) <= DICTIONARY:
            return text or b"\n" * 8
        cuts = range(0, DICTIONARY // EXCERPT)
        return b"".join(text[len(text) * i // len(cuts) :][:EXCERPT] for i in cuts)

    start = QualityModel(dictionary(1), dictionary(0), 0.0, 1.0, 0.0)

    def run(batches):
        for batch in slices(batches):
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "quality": batch.column("quality"),
                "gain": _gains(text_bytes(batch), start), "n_bytes": [len(t) for t in text_bytes(batch)]})

    held = (
        taught.where(~for_dictionary).select("doc_id", F.col("quality").cast("int").alias("quality"), "text")
        .mapInArrow(run, "doc_id long, quality int, gain double, n_bytes long").collect()
    )
    held.sort(key=tuple)
    good = sum(r.quality for r in held)
    if not held or good in (0, len(held)):
        present = {r.quality for r in rows} | {r.quality for r in held}
        return QualityModel(start.good, start.bad, 0.0, 0.0, {(0,): -5.0, (1,): 5.0}.get(tuple(present), 0.0))
    usual = float(np.median([r.gain for r in held if r.quality]))
    x = np.array([r.gain + PRIOR_BYTES * usual / (r.n_bytes + PRIOR_BYTES) for r in held])
    slope, offset = _fit_logistic(x, np.array([r.quality for r in held], float))
    return QualityModel(start.good, start.bad, usual, slope, offset)


def scored_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every document.

    Null texts are scored as empty ones; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in slices(batches):
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id"), "score": scores(text_bytes(batch), shared.value)})

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def keep_good_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """The documents that score at least ``THRESHOLD``, with all their columns."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return keep_rows(docs, text, lambda texts: [s >= THRESHOLD for s in scores(texts, shared.value)])


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document in a folder of tables."""
    docs = read_documents(spark, tables_dir)
    return scored_documents(docs, fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))
