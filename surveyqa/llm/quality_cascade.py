"""Rule-based text filtering as a short-circuit cascade.

Each rule can reject a document on one measure.  The cost of a rule and the
share of documents it rejects are estimated on a sample; the rules then run in
order of rejections per second, and a document rejected by one rule never
reaches the next.  The order changes the speed, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyqa.llm.workers import keep_rows, read_documents, ship_package, slices, text_bytes

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))


class Measures:
    """Measures of one text, each computed when first asked for."""

    def __init__(self, text: bytes | None):
        self.text = text or b""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()  # bytes split at exactly space, tab and the line breaks

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(b"".join(self.words).decode())

    @cached_property
    def n_symbols(self) -> int:
        return len(self.text) - len(self.text.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        return [line for line in self.text.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside a five-word window that occurs at least twice."""
        n = self.n_words - WINDOW + 1
        if n < 2:
            return 0
        hashes = np.fromiter(map(hash, self.words), np.int64, self.n_words).view(np.uint64)
        mixed = np.zeros(n, np.uint64)
        for i in range(WINDOW):
            mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
        order = np.argsort(mixed)
        same = mixed[order[1:]] == mixed[order[:-1]]
        if not same.any():
            return 0
        suspects = np.unique(np.concatenate([order[1:][same], order[:-1][same]])).tolist()
        first: dict[tuple, int] = {}  # equal hashes are confirmed on the words themselves
        covered = np.zeros(self.n_words + 1, np.int64)
        for i in suspects:
            window = tuple(self.words[i : i + WINDOW])
            seen = first.setdefault(window, i)
            if seen != i:
                for start in (i, seen):
                    covered[start : start + WINDOW] = 1
        return int(covered.sum())

    @cached_property
    def upper_share(self) -> float:
        upper = len(self.text) - len(self.text.translate(None, _UPPER))
        lower = len(self.text) - len(self.text.translate(None, _LOWER))
        return upper / max(1, upper + lower)


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Measures], bool]


BASE_RULES = (
    Rule("too_short", lambda m: m.n_words < 10),
    Rule("repeated_passages", lambda m: 100 * m.n_repeat_words > 20 * m.n_words),
)
MORE_RULES = (
    Rule("symbols", lambda m: 10 * m.n_symbols > m.n_words),
    Rule("repeated_lines", lambda m: m.n_dup_lines > 2 and 10 * m.n_dup_lines > 3 * len(m.lines)),
    Rule("word_length", lambda m: not 2 * m.n_words <= m.word_chars <= 15 * m.n_words),
    Rule("capitals", lambda m: m.upper_share > 0.5),
    Rule("stuttering", lambda m: 5 * sum(map(bytes.__eq__, m.words, m.words[1:])) > m.n_words),
)


def rule_order(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = BASE_RULES + MORE_RULES,
               sample_rows: int = 1000) -> list[Rule]:
    """The rules by rejections per second, measured on about ``sample_rows`` documents.

    The sample is measured where it lies; the Spark driver receives two sums
    per rule.  Without documents the given order stands.
    """
    ship_package(docs.sparkSession)
    rules = list(rules)

    def run(batches):
        seconds, rejected = [0.0] * len(rules), [0] * len(rules)
        for batch in slices(batches):
            for value in text_bytes(batch):
                for i, rule in enumerate(rules):
                    fresh = Measures(value)
                    began = time.perf_counter()
                    rejected[i] += rule.rejects(fresh)
                    seconds[i] += time.perf_counter() - began
        yield pa.RecordBatch.from_pydict(
            {"rule": pa.array(range(len(rules)), pa.int32()), "seconds": seconds, "rejected": rejected})

    texts = docs.select(F.col(text).alias("text"))
    share = min(1.0, sample_rows / max(1, texts.count()))
    sums = (
        texts.sample(share, seed=7)
        .mapInArrow(run, "rule int, seconds double, rejected long")
        .groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected"))
    )
    gain = {r.rule: r.rejected / (r.seconds + 1e-9) for r in sums.collect()}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -gain.get(i, 0.0))]


def measured_documents(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``doc_id``, the base measures and the verdict of every document.

    A null text counts as empty; repeated rows are judged one by one; other
    columns are ignored.
    """
    ship_package(docs.sparkSession)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def run(batches):
        for batch in slices(batches):
            measured = [Measures(value) for value in text_bytes(batch)]
            out = {"doc_id": batch.column("doc_id")}
            out |= {name: pa.array([getattr(m, name) for m in measured], pa.int64()) for name in names}
            failed = [any(rule.rejects(m) for rule in BASE_RULES) for m in measured]
            out["base_failed"] = failed
            out["kept"] = [not bad and not any(rule.rejects(m) for rule in rules)
                           for bad, m in zip(failed, measured)]
            yield pa.RecordBatch.from_pydict(out)

    columns = ", ".join(f"{name} long" for name in ("doc_id", *names))
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, f"{columns}, base_failed boolean, kept boolean")


def keep_good_documents(docs: DataFrame, text: str = "text", sample_rows: int = 1000) -> DataFrame:
    """The documents that no rule rejects, with all their columns.

    Null and very short texts are rejected.  Repeated rows stay repeated.
    """
    order = rule_order(docs, text, sample_rows=sample_rows)

    def verdicts(texts):
        measured = map(Measures, texts)
        return [not any(rule.rejects(m) for rule in order) for m in measured]

    return keep_rows(docs, text, verdicts)


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule measures and verdict of every document in a folder of tables."""
    docs = read_documents(spark, tables_dir)
    return measured_documents(docs, rule_order(docs))
