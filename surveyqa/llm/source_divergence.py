"""Which sources of a language use other words than the rest, and which words.

First pass: in how many documents of a language does each term occur?  Terms in
enough documents are kept.  Every language gets minimal perfect hashes of its
kept terms, built in shards of bounded size; they give each term a slot of its
own, and the stored terms tell strangers apart.  Second pass: the hashes are
broadcast, and every task adds up the terms of each source in a dense array.

A term's rate in a group is ``1 + floor(SCALE * (count + SMOOTHING) / (N +
SMOOTHING * V))`` for ``N`` occurrences of the ``V`` kept terms; all arithmetic
is on whole numbers.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveyqa.llm.workers import read_documents, save, ship_package, slices, text_bytes

MIN_DOCUMENTS = 30
SMOOTHING = 5
SCALE = 1_000_000_000
TOP_TERMS = 50
SHARD_TERMS = 1 << 17  # kept terms of one perfect hash, about
SHARD_BITS = 32  # of a slot number, for the place within a shard
HASH_BYTES = 256 << 20  # of terms and hashes that are broadcast at a time
TERM_BYTES = 80  # that a kept term takes besides its text, about
TALLY = 200_000  # distinct terms, and
TALLY_BYTES = 32 << 20  # their bytes, that a task counts before it hands them on
SLOTS = 4_000_000  # counters of one task
BLOCK_BITS = 10  # 1024 terms are compared together
PART = 1 << 20  # bytes of a long text that are split at a time
COUNTS = "lang string, source string, slot long, n long"
# Runs of letters A to Z and of characters beyond ASCII, in lower-cased UTF-8.
_TERMS = re.compile(rb"[a-z\x80-\xff]+")
_GAP = re.compile(rb"[^a-z\x80-\xff]|\Z")
_ODD = np.uint64(0x9E3779B97F4A7C15)


def terms(text: bytes | None):
    """The terms of a UTF-8 text in lists, so that a long text is never split whole."""
    text, start = (text or b"").lower(), 0  # of bytes, this changes A to Z only
    while start < len(text):
        end = _GAP.search(text, min(start + PART, len(text))).start()
        yield _TERMS.findall(text, start, end)
        start = end + 1


class PerfectHash:
    """Numbers ``n`` different 64-bit values from 0 to ``n - 1``.

    Every value marks a place in a bit table; values alone in their place are
    numbered there, the others try again in the next, smaller table.
    """

    def __init__(self, tables: list[np.ndarray]):
        sizes = np.cumsum([0, *(int(t.sum()) for t in tables)])
        self.tables = [(t, np.cumsum(t) - 1 + size) for t, size in zip(tables, sizes)]

    @staticmethod
    def place(values: np.ndarray, turn: int, size: int) -> np.ndarray:
        mixed = (values ^ (values >> np.uint64(29))) * (_ODD + np.uint64(2 * turn))
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, values: np.ndarray) -> list[np.ndarray]:
        tables = []
        while len(values):
            place = cls.place(values, len(tables), 2 * len(values))
            alone = np.bincount(place, minlength=2 * len(values)) == 1
            tables.append(alone)
            values = values[~alone[place]]
        return tables

    def slots(self, values: np.ndarray) -> np.ndarray:
        """The number of each value; a value that was not there gets any number, or -1."""
        out, rest = np.full(len(values), -1), np.arange(len(values))
        for turn, (alone, number) in enumerate(self.tables):
            place = self.place(values[rest], turn, len(alone))
            hit = alone[place]
            out[rest[hit]] = number[place[hit]]
            rest = rest[~hit]
        return out


def hashes(found: list[bytes], seed: int) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(term, seed) for term in found], np.uint64)


class TermTable:
    """One shard of a language's kept terms, each in its own slot."""

    def __init__(self, shard: int, seed: int, tables: list[bytes], kept: list[bytes]):
        self.first, self.seed, self.size = shard << SHARD_BITS, seed, len(kept)
        self.hash = PerfectHash([np.frombuffer(t, bool) for t in tables])
        self.kept = np.array([*kept, None], object)  # the last one stands for no slot

    def places(self, found: list[bytes]) -> np.ndarray:
        """The slot of every term within the shard, -1 where another term is stored."""
        place = self.hash.slots(hashes(found, self.seed))
        return np.where((self.kept[place] == np.array(found, object)).astype(bool), place, -1)


def shard_of(term: bytes, shards: int) -> int:
    return xxhash.xxh3_64_intdigest(term, 1) % shards if shards > 1 else 0


def document_frequencies(docs: DataFrame) -> DataFrame:
    """``lang, term, n``: the number of documents of a language with each term (UTF-8)."""
    def count(batches):
        seen: dict[str, Counter] = {}

        def hand_on():
            for lang, tally in seen.items():
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * len(tally), pa.string()), "term": pa.array(tally.keys(), pa.binary()),
                    "n": pa.array(tally.values(), pa.int64())})
            seen.clear()

        for batch in slices(batches):
            for lang, text in zip(batch.column("lang").to_pylist(), text_bytes(batch)):
                seen.setdefault(lang, Counter()).update(set().union(*terms(text)))
            if (sum(map(len, seen.values())) > TALLY
                    or sum(len(term) for tally in seen.values() for term in tally) > TALLY_BYTES):
                yield from hand_on()
        yield from hand_on()

    return docs.select("lang", "text").mapInArrow(count, "lang string, term binary, n long").groupBy(
        "lang", "term").agg(F.sum("n").alias("n"))


def hashed_terms(kept: DataFrame, shard_terms: int = SHARD_TERMS) -> DataFrame:
    """Perfect hashes of the kept terms of each language, one row per shard.

    ``terms`` are in slot order; ``tables`` and ``seed`` make up the hash.
    """
    def deal(batches):
        for batch in slices(batches, 10_000):
            shard = [shard_of(*row) for row in zip(batch.column("term").to_pylist(), batch.column("shards").to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shard, pa.int32())], names=[*batch.schema.names, "shard"])

    def build(table: pa.Table) -> pa.Table:
        found, seed = table["term"].to_pylist(), 2
        while len(np.unique(values := hashes(found, seed))) < len(values):
            seed += 1  # two terms share a value
        tables = PerfectHash.build(values)
        ordered = np.array(found, object)[np.argsort(PerfectHash(tables).slots(values))].tolist()
        return table.slice(0, 1).select(["lang", "shard", "shards"]).append_column(
            "seed", pa.array([seed], pa.int32())).append_column(
            "tables", pa.array([[t.tobytes() for t in tables]], pa.list_(pa.binary()))).append_column(
            "terms", pa.array([ordered], pa.list_(pa.binary())))

    shards = kept.groupBy("lang").agg(F.ceil(F.count("*") / F.lit(shard_terms)).cast("int").alias("shards"))
    dealt = kept.join(shards, "lang").select("lang", "term", "shards").mapInArrow(
        deal, "lang string, term binary, shards int, shard int")
    return dealt.groupBy("lang", "shard").applyInArrow(
        build, "lang string, shard int, shards int, seed int, tables array<binary>, terms array<binary>")


def count_terms(docs: DataFrame, tables: dict[str, dict[int, TermTable]], shards: dict[str, int]) -> DataFrame:
    """``lang, source, slot, n``: occurrences of the terms of the given shards in each source.

    ``shards`` has the number of all shards of each language.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tables, shards))

    def count(batches):
        tables, shards = shared.value
        counters: dict[tuple[str, str, int], np.ndarray] = {}
        held = 0

        def hand_on():
            for (lang, source, shard), counts in counters.items():
                used = np.flatnonzero(counts)
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * len(used), pa.string()), "source": pa.array([source] * len(used), pa.string()),
                    "slot": used + tables[lang][shard].first, "n": counts[used]})
            counters.clear()

        for batch in slices(batches, 1024):
            seen: dict[tuple[str, str], Counter] = {}
            for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source")), text_bytes(batch)):
                if lang in tables:
                    tally = seen.setdefault((lang, source), Counter())
                    for found in terms(text):
                        tally.update(found)
            for (lang, source), tally in seen.items():
                dealt: dict[int, list[bytes]] = {}
                for term in tally:
                    dealt.setdefault(shard_of(term, shards[lang]), []).append(term)
                for shard in dealt.keys() & tables[lang].keys():
                    table, group = tables[lang][shard], (lang, source, shard)
                    if group not in counters:
                        if held + table.size > SLOTS:
                            yield from hand_on()
                            held = 0
                        counters[group] = np.zeros(table.size, np.int64)
                        held += table.size
                    place, n = table.places(dealt[shard]), np.array([tally[term] for term in dealt[shard]])
                    counters[group][place[place >= 0]] += n[place >= 0]
        yield from hand_on()

    return docs.select("lang", "source", "text").mapInArrow(count, COUNTS).groupBy(
        "lang", "source", "slot").agg(F.sum("n").alias("n"))


def group_counts(docs: DataFrame, hashed: DataFrame, hash_bytes: int = HASH_BYTES) -> DataFrame:
    """Occurrences of every kept term in each source.

    The hashes come to the Spark driver one after the other.  As many as fit
    ``hash_bytes`` are broadcast together; more terms take more passes over the
    documents.
    """
    counts: list[DataFrame] = []
    tables: dict[str, dict[int, TermTable]] = {}
    shards: dict[str, int] = {}
    used = 0
    for row in hashed.toLocalIterator():
        size = sum(len(term) + TERM_BYTES for term in row.terms)
        if tables and used + size > hash_bytes:
            counts.append(save(count_terms(docs, tables, shards), "term-counts"))
            tables, used = {}, 0
        shards[row.lang] = row.shards
        tables.setdefault(row.lang, {})[row.shard] = TermTable(
            row.shard, row.seed, [bytes(t) for t in row.tables], [bytes(t) for t in row.terms])
        used += size
    if tables:
        counts.append(save(count_terms(docs, tables, shards), "term-counts"))
    return reduce(DataFrame.unionByName, counts) if counts else docs.sparkSession.createDataFrame([], COUNTS)


def rate(n: Column | str) -> Column:
    """A term's rate where it occurs ``n`` times among ``total`` occurrences of ``kept`` terms."""
    count = F.col(n) if isinstance(n, str) else n
    share = (F.lit(SCALE).cast("decimal(10,0)") * (count + SMOOTHING)).alias("share")
    return F.call_function("div", share, F.col("total") + SMOOTHING * F.col("kept")) + 1


def source_distances(rates: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value``: summed differences of the rates of each two sources of a language.

    ``groups`` has every source with the rate of a term that it lacks.  It is
    broadcast: the result has a row for every two sources of a language, so the
    sources themselves are few.  Terms are compared in blocks of bounded size.
    """
    absent: dict[str, dict[str, int]] = {}
    for row in groups.select("lang", "source", "absent").toLocalIterator():
        absent.setdefault(row.lang, {})[row.source] = row.absent
    shared = groups.sparkSession.sparkContext.broadcast(absent)

    def compare(table: pa.Table) -> pa.Table:
        lang = table["lang"][0].as_py()
        sources = list(shared.value[lang])
        row_of = {source: row for row, source in enumerate(sources)}
        table = table.filter(pa.compute.is_valid(table["slot"]))
        slots, columns = np.unique(table["slot"].to_numpy(), return_inverse=True)
        block = np.repeat(np.array(list(shared.value[lang].values()), np.int64)[:, None], len(slots), axis=1)
        block[[row_of[source] for source in table["source"].to_pylist()], columns] = table["rate"].to_numpy()
        away = np.concatenate([np.abs(block - one).sum(axis=1) for one in block])
        first, second = (side.ravel() for side in np.indices((len(sources), len(sources))))
        names, other = pa.array(sources, pa.string()), first != second
        return pa.table({"lang": pa.array([lang] * int(other.sum()), pa.string()), "source": names.take(first[other]),
                         "item": names.take(second[other]), "value": away[other]})

    # A row without a term for each language: its sources are compared even if no term is kept.
    rows = rates.select("lang", "source", "slot", "rate").unionByName(
        groups.select("lang").distinct(), allowMissingColumns=True)
    blocks = rows.withColumn("block", F.shiftright("slot", BLOCK_BITS))
    return blocks.groupBy("lang", "block").applyInArrow(compare, "lang string, source string, item string, value long").groupBy(
        "lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS,
                  shard_terms: int = SHARD_TERMS, hash_bytes: int = HASH_BYTES) -> DataFrame:
    """How far the sources of each language differ in their words, and which words stand out.

    Returns ``lang, source, part, item, value, rank``.  Part ``pair`` ranks the
    other sources of the language by distance, the farthest first: differences
    of rates summed over the terms that at least ``min_documents`` documents of
    the language have, 0 without such terms.  Part ``term`` has the ``top`` terms
    that the source uses more than its language does, by difference of rates.
    Ties are in code point order.  A null ``text``, ``lang`` or ``source`` counts
    as empty text; repeated rows count each time.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = save(document_frequencies(docs).where(F.col("n") >= min_documents).select("lang", "term"), "kept-terms")
    hashed = save(hashed_terms(kept, shard_terms), "term-hashes")
    counts = group_counts(docs, hashed, hash_bytes)

    sizes = kept.groupBy("lang").agg(F.count("*").alias("kept"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = save(
        docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
        .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("kept", F.lit(0)).alias("kept"))
        .withColumn("absent", F.when(F.col("kept") > 0, rate(F.lit(0))).otherwise(0)), "source-totals")
    rates = counts.join(groups, ["lang", "source"]).withColumn("rate", rate("n"))

    words = hashed.select("lang", "shard", F.posexplode("terms").alias("place", "term")).select(
        "lang", (F.shiftleft(F.col("shard").cast("long"), SHARD_BITS) + F.col("place")).alias("slot"),
        F.col("term").cast("string").alias("item"))
    languages = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.max("kept").alias("kept"))
    usual = counts.groupBy("lang", "slot").agg(F.sum("n").alias("n")).join(languages, "lang").select(
        "lang", "slot", rate("n").alias("usual"))
    above = rates.join(usual, ["lang", "slot"]).where("rate > usual").join(words, ["lang", "slot"]).select(
        "lang", "source", "item", (F.col("rate") - F.col("usual")).alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    parts = [
        found.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
        for part, found in (("pair", source_distances(rates, groups)), ("term", above))]
    return parts[0].unionByName(parts[1].where(F.col("rank") <= top))


def diverging_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit over all documents in a folder of tables."""
    return audit_sources(read_documents(spark, tables_dir))
