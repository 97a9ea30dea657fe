"""Language identification with error-correcting output codes.

Every language gets a codeword of bits.  One binary classifier per bit, over
hashed letter n-grams, says how strongly a text looks like the languages whose
bit is 1.  Decoding weighs each classifier's loss by how often it was right for
a language in training and takes the nearest codeword; a text almost as near to
a second codeword is flagged as ambiguous.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyqa.llm.workers import held_out, read_documents, save, ship_package, slices

BUCKETS = 1 << 14
UNDETERMINED = "und"
PART = 1 << 20  # bytes of a long text that are counted at a time
EVIDENCE = 40  # n-grams after which more text adds no confidence
AMBIGUOUS = 0.7  # a best language with less probability than this is flagged
_SPACES = bytes(c if chr(c).isalpha() or c > 127 else 32 for c in range(256))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # language x bit, +1 or -1
    weights: np.ndarray  # bucket x bit, log odds of an n-gram
    trust: np.ndarray  # language x bit, each row sums to 1


def ngram_counts(text: str) -> np.ndarray:
    """Hashed counts of the two- and three-byte sequences of lower-case words."""
    data = np.frombuffer(b" " + text.lower().encode("utf-8", "replace").translate(_SPACES) + b" ", np.uint8)
    counts = np.zeros(BUCKETS, np.float32)
    for start in range(0, len(data) - 2, PART):
        part = data[start : start + PART + 2].astype(np.uint32)
        pairs = part[:-1] * np.uint32(0x01000193) + part[1:]
        triples = pairs[:-1] * np.uint32(0x9E3779B1) + part[2:]
        for grams in (pairs[: len(triples)] * np.uint32(0x85EBCA6B), triples * np.uint32(0xC2B2AE35)):
            counts += np.bincount(grams >> np.uint32(18), minlength=BUCKETS)
    counts[_BLANK] = 0
    return counts


def _blank_buckets() -> list[int]:
    # Runs of spaces (where digits and signs stood) say nothing about a language.
    space = np.uint64(32)
    pair = (space * np.uint64(0x01000193) + space) & np.uint64(0xFFFFFFFF)
    triple = (pair * np.uint64(0x9E3779B1) + space) & np.uint64(0xFFFFFFFF)
    mixed = ((pair * np.uint64(0x85EBCA6B)), (triple * np.uint64(0xC2B2AE35)))
    return [int((m & np.uint64(0xFFFFFFFF)) >> np.uint64(18)) for m in mixed]


_BLANK = _blank_buckets()


def code_matrix(languages: int) -> np.ndarray:
    """One row of +1 and -1 per language.

    Up to six languages use every distinct split in two; more use random
    splits, the best of 200 draws by smallest distance between two rows.
    """
    if languages < 2:
        return np.ones((languages, 1), np.int8)
    if languages <= 6:
        splits = range(1, 1 << (languages - 1))
        return np.array([[1 if split >> row & 1 else -1 for split in splits] for row in range(languages)], np.int8)
    random, bits = np.random.default_rng(1), 12 * math.ceil(math.log2(languages))
    best, distance = None, -1
    for _ in range(200):
        codes = np.where(random.random((languages, bits)) < 0.5, 1, -1).astype(np.int8)
        codes[0] = np.where((codes == codes[0]).all(axis=0), -codes[0], codes[0])  # every bit splits
        apart = bits - codes.astype(np.int32) @ codes.T.astype(np.int32)
        smallest = int(apart[~np.eye(languages, dtype=bool)].min())
        if smallest > distance:
            best, distance = codes, smallest
    return best


def _margins(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Text x bit: summed log odds, as if a text had at most ``EVIDENCE`` n-grams."""
    seen = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return counts @ weights / seen * np.minimum(seen, EVIDENCE)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def predict(texts: list[str | None], model: LanguageModel) -> list[tuple[str, float, bool]]:
    """Language, probability and ambiguity of each text."""
    known = [i for i, text in enumerate(texts) if has_letter(text)]
    out = [(UNDETERMINED, 0.0, True)] * len(texts)
    if not known or not model.languages:
        return out
    margins = _margins(np.stack([ngram_counts(texts[i]) for i in known]), model.weights)
    loss = np.logaddexp(0, -margins[:, None, :] * model.codes[None])
    distance = (loss * model.trust[None]).sum(axis=2)
    near = np.exp(distance.min(axis=1, keepdims=True) - distance)
    near /= near.sum(axis=1, keepdims=True)
    for i, row in zip(known, near):
        best = int(row.argmax())
        out[i] = (model.languages[best], float(row[best]), bool(row[best] < AMBIGUOUS))
    return out


def fit_languages(docs: DataFrame, per_language: int = 1000) -> LanguageModel:
    """Learn from about ``per_language`` documents of each language.

    Ids outside the held-out fifth teach, chosen by hash.  Rows without an id or
    language are passed over, as are texts without a letter; a language that has
    no others is not learned.  N-grams are counted where the documents lie; the
    Spark driver receives one row per language and n-gram bucket.
    """
    ship_package(docs.sparkSession)
    usable = docs.select(F.col("doc_id").cast("long"), "text", "lang").where(
        F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    rates = usable.groupBy("lang").agg((F.lit(float(per_language)) / F.count("*")).alias("rate"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    # One row per language: the documents stay where they are, however many share a language.
    drawn = usable.join(F.broadcast(rates), "lang").where((draw < F.col("rate")) & F.col("text").rlike(r"\p{L}"))
    sample = save(drawn.select("lang", "text"), "language-sample")

    def count(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                sums[lang] = sums.get(lang, 0) + ngram_counts(text).astype(np.int64)
        for lang, counts in sums.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(used), pa.string()), "bucket": used, "n": counts[used]})

    rows = (
        sample.mapInArrow(count, "lang string, bucket long, n long")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).collect()
    )
    languages = sorted({r.lang for r in rows})
    counts = np.zeros((len(languages), BUCKETS))
    for r in rows:
        counts[languages.index(r.lang), r.bucket] = r.n
    shares = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
    codes = code_matrix(len(languages))
    weights = np.stack([
        np.log(shares[bit > 0].mean(axis=0)) - np.log(shares[bit < 0].mean(axis=0))
        if (bit < 0).any() else np.zeros(BUCKETS) for bit in codes.T
    ], axis=1).astype(np.float32) if languages else np.zeros((BUCKETS, 1), np.float32)

    def judge(batches):
        for batch in slices(batches):
            if batch.num_rows:
                margins = _margins(np.stack([ngram_counts(t) for t in batch.column("text").to_pylist()]), weights)
                rows = [languages.index(lang) for lang in batch.column("lang").to_pylist()]
                right = (margins * codes[rows] > 0).astype(np.float64)
                yield pa.RecordBatch.from_pydict({
                    "lang": batch.column("lang"), "right": pa.array(right.tolist(), pa.list_(pa.float64()))})

    right = (
        sample.where(F.col("lang").isin(languages)).mapInArrow(judge, "lang string, right array<double>")
        .select("lang", F.posexplode("right").alias("bit", "right"))
        .groupBy("lang", "bit").agg(F.avg("right").alias("right")).collect()
    )
    trust = np.full(codes.shape, 1e-6)
    for r in right:
        trust[languages.index(r.lang), r.bit] += r.right
    return LanguageModel(languages, codes, weights, trust / trust.sum(axis=1, keepdims=True))


def labelled_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predicted language of every document from its whole text.

    Returns ``doc_id, held_out, lang_pred, score, ambiguous``.  A text that is
    null or has no letter is ``und`` with score 0; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in slices(batches, 128):
            found = predict(batch.column("text").to_pylist(), shared.value)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "lang_pred": [f[0] for f in found],
                "score": [f[1] for f in found], "ambiguous": [f[2] for f in found]})

    out = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, ambiguous boolean")
    return out.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document in a folder of tables."""
    docs = read_documents(spark, tables_dir)
    return labelled_documents(docs, fit_languages(docs))
