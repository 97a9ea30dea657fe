"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words with a smallest period ``q`` (words ``q`` apart are
the same) that goes round at least ``MIN_ROUNDS`` times and cannot be extended.

The words of a batch of texts are named in a dictionary of basic factors: equal
stretches of 1, 2, 4, 8 ... words get equal names, and a name of one length is
made from two names of half the length.  Where a stretch of ``L`` words comes
again within ``L`` words, both lie within twice its length, and the distance is
a period.  Consecutive places whose stretches come again at the same distance
form an arithmetic progression: it reaches from the run's first word to its
last.  Each length answers for the periods that the shorter ones cannot see, so
no run is proposed twice.  Places whose stretch comes only once are dropped,
which leaves little to do for the longer lengths.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyqa.llm.workers import free_name, ship_package, slices, text_bytes

MIN_WORDS = 6
MIN_ROUNDS = 4
TEXTS = 64  # searched together
_WORDS = re.compile(rb"[^\x20\x09-\x0D]+")
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def periodic_runs(names: np.ndarray, min_words: int = MIN_WORDS, min_rounds: int = MIN_ROUNDS) -> np.ndarray:
    """``start, length, period`` of every run in a sequence of integers, by start, then period."""
    total = len(names)
    places, keys = np.arange(total), names.astype(np.int64)
    found, size = [np.empty((0, 3), np.int64)], 1
    while len(places) > 1:
        order = np.argsort(keys, kind="stable")  # equal stretches side by side, in text order
        sorted_keys, sorted_places = keys[order], places[order]
        again = sorted_keys[1:] == sorted_keys[:-1]
        distance = np.zeros(total, np.int64)
        distance[sorted_places[:-1][again]] = np.diff(sorted_places)[again]
        fits = np.flatnonzero((distance > size // 2) & (distance <= size))
        if len(fits):
            period = distance[fits]
            first = np.flatnonzero(np.r_[True, (np.diff(fits) != 1) | (np.diff(period) != 0)])
            last = np.r_[first[1:], len(fits)] - 1
            length = fits[last] - fits[first] + size + period[first]
            long_enough = length >= np.maximum(min_words, min_rounds * period[first])
            found.append(np.stack([fits[first], length, period[first]], axis=1)[long_enough])
        repeated = np.r_[again, False] | np.r_[False, again]
        name = np.full(total + size, -1, np.int64)
        name[sorted_places[repeated]] = np.cumsum(np.r_[True, ~again])[repeated]
        places = np.flatnonzero(name >= 0)
        places = places[name[places + size] >= 0]
        keys = name[places] * (total + 1) + name[places + size]
        size *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words that no run repeats: of each run only the first period stays."""
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return [word for word, inside in zip(words, np.cumsum(edges).tolist()) if not inside]


def runs_of_texts(texts: list[bytes | None]) -> tuple[list[np.ndarray], list[bytes]]:
    """Runs and text without repeats of UTF-8 texts; None counts as empty.

    The texts are searched as one sequence.  A name that occurs nowhere else
    stands between two texts, so no run crosses them.
    """
    words = [_WORDS.findall(text or b"") for text in texts]
    flat = pa.array([word for one in words for word in one], pa.large_binary()).dictionary_encode()
    sizes = np.array([len(one) for one in words])
    starts = np.cumsum(sizes + 1) - sizes - 1
    names = len(flat.dictionary) + np.arange(int(sizes.sum()) + len(words))
    inside = np.ones(len(names), bool)
    inside[starts + sizes] = False
    names[inside] = flat.indices.to_numpy()
    runs = periodic_runs(names)
    bounds = np.searchsorted(runs[:, 0], np.r_[starts, len(names)])
    own = [runs[a:b] - [start, 0, 0] for a, b, start in zip(bounds[:-1], bounds[1:], starts)]
    return own, [b" ".join(without_repeats(one, found)) for one, found in zip(words, own)]


def with_runs(docs: DataFrame, text: str = "text", runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """Add the runs of every whole text, and the text without their repeats.

    Runs are ordered by start, then period; starts count words from 0.  The
    collapsed text joins the words that stay by one space.  A null or blank text
    has no runs and collapses to an empty text.  A new column whose name is
    taken is lengthened by "_".
    """
    ship_package(docs.sparkSession)
    runs = free_name(docs, runs)
    out = docs.withColumn(runs, F.array().cast("array<struct<start: bigint, length: bigint, period: bigint>>"))
    collapsed = free_name(out, collapsed)
    schema = out.withColumn(collapsed, F.lit("").cast("string")).schema
    position = docs.columns.index(text)

    def run(batches):
        for batch in slices(batches, TEXTS):
            own, short = runs_of_texts(text_bytes(batch, position))
            table = np.concatenate(own) if own else np.empty((0, 3), np.int64)
            offsets = np.cumsum([0, *map(len, own)])
            rows = pa.StructArray.from_arrays([pa.array(c) for c in table.T], fields=list(_RUN))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows),
                 pa.array(short, pa.binary()).cast(pa.string())],
                names=[*batch.schema.names, runs, collapsed])

    return docs.mapInArrow(run, schema)


def run_summary(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, its longest run and digests.

    Among equally long runs the first counts, then the one of smaller period; a
    document without runs has nulls there.  ``runs_sha256`` digests a line
    ``start,length,period`` for each run, ``collapsed_sha256`` the text without
    repeats.  ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    """
    found = with_runs(docs.select(F.col("doc_id").cast("long"), "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.before")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.shorter")).alias("period"),
        F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
