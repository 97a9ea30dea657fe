"""Near-duplicate documents by SimHash fingerprints.

Two 64-bit fingerprints link when few bits differ.  The fingerprint is cut into
so few segments that, of two linked ones, some segment differs in at most one
bit.  Each segment is indexed under every variant with one bit deleted: two
segments one bit apart share a variant.  An equality join on the variants finds
the candidates and the bit distance confirms them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyqa.llm.components import connected_components
from surveyqa.llm.workers import free_name, read_documents, save, ship_package, slices, text_bytes

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
VARIANTS_PER_TASK = 1 << 21
FLUSH = 1 << 17  # shingles whose bits are counted at a time


def shingle_hashes(text: bytes, words: int = SHINGLE_WORDS) -> np.ndarray:
    """XXH64 of every run of ``words`` lower-cased words joined by single spaces."""
    tokens = text.lower().split()  # on bytes: A-Z only, split at space, tab and line breaks
    if not tokens:
        return np.empty(0, np.uint64)
    joined = b" ".join(tokens)
    if len(tokens) <= words:
        return np.array([xxhash.xxh64_intdigest(joined, SEED)], np.uint64)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(tokens) - words + 1].tolist()
    digest = xxhash.xxh64_intdigest
    return np.fromiter(
        (digest(joined[a:b], SEED) for a, b in zip(starts, ends[words - 1 :].tolist())), np.uint64, len(starts))


def _bit_counts(hashes: np.ndarray, starts: list[int]) -> np.ndarray:
    """Set bits per position, for each run of hashes that begins at ``starts``."""
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return np.add.reduceat(bits, starts, axis=0, dtype=np.int64)


def fingerprints(texts: list[bytes | None], words: int = SHINGLE_WORDS) -> np.ndarray:
    """SimHash of each text: the bits set in over half of its shingle hashes."""
    out = np.zeros(len(texts), np.uint64)
    waiting: list[tuple[int, np.ndarray]] = []

    def flush() -> None:
        if waiting:
            sizes = np.array([len(h) for _, h in waiting])
            counts = _bit_counts(np.concatenate([h for _, h in waiting]), (np.cumsum(sizes) - sizes).tolist())
            out[[i for i, _ in waiting]] = pack(2 * counts > sizes[:, None])
            waiting.clear()

    def pack(bits: np.ndarray) -> np.ndarray:
        return np.packbits(bits, axis=1).view(">u8").ravel().astype(np.uint64)

    held = 0
    for i, text in enumerate(texts):
        hashes = shingle_hashes(text or b"", words)
        if len(hashes) > FLUSH:
            counts = sum(_bit_counts(hashes[a : a + FLUSH], [0]) for a in range(0, len(hashes), FLUSH))
            out[i] = pack(2 * counts > len(hashes))[0]
        elif len(hashes):
            if held + len(hashes) > FLUSH:
                flush()
                held = 0
            waiting.append((i, hashes))
            held += len(hashes)
    flush()
    return out


def fingerprinted(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with ``fingerprint`` (a long holding the 64 bits) in place of ``text``."""
    ship_package(docs.sparkSession)
    others = docs.drop("text")
    names = others.columns

    def run(batches):
        for batch in slices(batches):
            prints = fingerprints(text_bytes(batch), words).view(np.int64)
            yield pa.RecordBatch.from_pydict({**{c: batch.column(c) for c in names}, "fingerprint": prints})

    return docs.mapInArrow(run, others.withColumn("fingerprint", F.lit(None).cast("long")).schema)


def _distance(a, b):
    return F.bit_count(a.bitwiseXOR(b))


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``node, other`` that connect all fingerprints at most ``max_distance`` bits apart.

    ``prints`` has distinct values in ``fingerprint``.  A variant shared by two
    fingerprints is settled by their bit distance.  Where more share a variant,
    comparing all of them would grow with the square of their number; with
    fingerprints one bit away from each other's neighbours that is not needed:
    two values are within two bits exactly if some value lies within one bit of
    both.  Such crowded fingerprints are therefore grouped by these midpoints
    (at most 65 share one) and each is linked to the smallest of its group.
    """
    if max_distance not in (1, 2):
        raise ValueError("max_distance must be 1 or 2")
    segments = max_distance // 2 + 1  # so that some segment differs in at most one bit
    width = BITS // segments

    def low_bits(column, n: int):
        return column.bitwiseAND(F.lit((1 << n) - 1)) if n < BITS else column

    parts = [low_bits(F.shiftrightunsigned("fingerprint", i * width), width) for i in range(segments)]
    variants = [
        F.struct(F.lit(i).cast("byte").alias("segment"), F.lit(bit).cast("byte").alias("deleted"),
                 F.shiftleft(F.shiftrightunsigned(part, bit + 1) if bit < BITS - 1 else F.lit(0), bit)
                 .bitwiseOR(low_bits(part, bit)).alias("rest"))
        for i, part in enumerate(parts) for bit in range(width)
    ]
    # Every core takes part; beyond that, tasks of a bounded size.
    tasks = max(prints.sparkSession.sparkContext.defaultParallelism, prints.count() * len(variants) // VARIANTS_PER_TASK)
    shared = save(
        prints.repartition(tasks).select("fingerprint", F.inline(F.array(*variants))).groupBy("segment", "deleted", "rest")
        .agg(F.count("*").alias("n"), F.min("fingerprint").alias("node"), F.max("fingerprint").alias("other"))
        .where((F.col("n") > 2) | ((F.col("n") == 2) & (_distance(F.col("node"), F.col("other")) <= max_distance))),
        "shared-variants")
    pairs = shared.where("n = 2").select("node", "other").distinct()
    # A crowded variant stands for two segment values: with the deleted bit clear and set.
    clear, bit = F.expr(
        "shiftleft(shiftright(rest, deleted), deleted + 1) | (rest & (shiftleft(1L, deleted) - 1))"
    ), F.expr("shiftleft(1L, deleted)")
    values = shared.where("n > 2").select(
        "segment", F.explode(F.array(clear, clear.bitwiseOR(bit))).alias("part")).distinct()
    crowded = prints.select("fingerprint", F.posexplode(F.array(*parts)).alias("segment", "part")).join(
        values, ["segment", "part"], "left_semi")
    flips = [F.lit(flip) for flip in (0, *(1 << bit for bit in range(BITS - 1)), -(1 << (BITS - 1)))]
    groups = (
        crowded.select("fingerprint").distinct()
        .select("fingerprint", F.explode(F.array(*flips)).alias("flip"))
        .groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("midpoint"))
        .agg(F.min("fingerprint").alias("least"), F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
    )
    if max_distance < 2:  # then a midpoint links its neighbours only if it is a fingerprint itself
        groups = groups.where(F.array_contains("members", F.col("midpoint"))).withColumn("least", F.col("midpoint"))
    midpoints = groups.select(F.col("least").alias("node"), F.explode("members").alias("other")).where(
        "node <> other").distinct()
    return pairs.unionByName(midpoints)


def _with_roots(prints: DataFrame, max_distance: int) -> DataFrame:
    """``prints`` with ``root``: the smallest fingerprint reachable over links."""
    roots = connected_components(near_links(prints, max_distance))
    return prints.join(roots, prints.fingerprint == roots.node, "left").select(
        *[prints[c] for c in prints.columns], F.coalesce("root", "fingerprint").alias("root"))


def duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    ``component_id`` is the smallest id among the documents reachable over
    links.  Null and blank texts have fingerprint 0 and link like any other.
    Repeated rows stay; a null id never becomes a component id unless the
    whole component lacks ids.
    """
    rows = save(fingerprinted(docs.select(F.col("doc_id").cast("long"), "text"), words), "fingerprints")
    prints = save(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    rooted = _with_roots(prints, max_distance)
    firsts = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(firsts, "root").select("fingerprint", "component_id")
    return rows.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One document of every near-duplicate group, with all its columns.

    The document with the smallest id stays; of rows in the group that repeat
    this id, one stays.  A group without any id keeps one row.  Ids may be
    missing or shared by different texts, so rows are told apart by a number
    that is saved with them.
    """
    number = free_name(docs, "row_number")
    numbered = save(docs.withColumn(number, F.monotonically_increasing_id()), "numbered-documents")
    rows = fingerprinted(numbered.select(F.col("doc_id").cast("long"), F.col(number).alias("row"), "text"), words)

    def first_row(row: str, doc_id: str):
        return F.min(F.struct(F.col(doc_id).isNull(), doc_id, F.col(row).alias("row")))["row"]  # missing ids come last

    prints = save(
        rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), first_row("row", "doc_id").alias("first_row")),
        "distinct-fingerprints")
    kept = _with_roots(prints, max_distance).groupBy("root").agg(first_row("first_row", "first_id").alias(number))
    return numbered.join(kept, number, "left_semi").select(*docs.columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document in a folder of tables."""
    groups = duplicate_groups(read_documents(spark, tables_dir))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
