"""Approximate nearest neighbours along shifted space-filling curves.

Vectors are projected to a few dimensions and ordered along several Hilbert
curves, each with its own projection and shift.  Near vectors tend to lie near
each other on at least one curve, so a query is compared with a window of
positions around its own on every curve; the candidates are merged and ranked
by their true cosine.

Equal vectors take one place on a curve, however many they are: the search runs
over distinct vectors, and the ids behind each are put in afterwards.

How wide the windows must be depends on the data.  The width is fitted: for a
sample of queries the true neighbours are found by comparing with all vectors,
and the window is made wide enough to reach ``recall`` of them.  Data without
structure need windows that hold most vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveyqa.llm.workers import save, ship_package, slices
from surveyqa.operators.ordering import global_positions

DIMENSIONS, BITS = 12, 5  # of the projected grid; a curve key has 60 bits
BLOCK = 2048  # consecutive vectors of a curve that are compared together
PAIRS = 32  # queries compared with a block at a time


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of integer coordinates below ``2**bits``."""
    x = cells.astype(np.uint64).T.copy()
    for level in range(bits - 1, 0, -1):  # undo the rotations of the coarser cubes
        top, low = np.uint64(1 << level), np.uint64((1 << level) - 1)
        for row in x:
            flip = (row & top) != 0
            swap = np.where(flip, np.uint64(0), (x[0] ^ row) & low)
            x[0] ^= np.where(flip, low, np.uint64(0)) ^ swap
            row ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    carry = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        carry ^= np.where((x[-1] >> np.uint64(level)) & np.uint64(1), np.uint64((1 << level) - 1), np.uint64(0))
    x ^= carry
    keys = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for row in x:
            keys = (keys << np.uint64(1)) | ((row >> np.uint64(level)) & np.uint64(1))
    return keys


def _curve_keys(unit: np.ndarray, curve: int, curves: int) -> np.ndarray:
    """Keys of unit vectors on one of the shifted curves."""
    size = unit.shape[1]
    used = min(DIMENSIONS, size)
    axes, _ = np.linalg.qr(np.random.default_rng(curve).normal(size=(size, used)))
    spread = 3 / np.sqrt(size)  # a coordinate of a random unit vector rarely exceeds this
    place = (unit @ axes / spread + 1) / 2 * 0.75 + 0.25 * curve / max(1, curves)
    return hilbert_keys(np.clip(place * (1 << BITS), 0, (1 << BITS) - 1).astype(np.uint64), BITS)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _nearest(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """Per query, its ``k`` best vectors, itself included: query id, vector id, cosine."""
    norms, query_norms = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
    for start in range(0, len(queries), PAIRS):
        part, part_ids = queries[start : start + PAIRS], query_ids[start : start + PAIRS]
        rough = part @ vectors.T / norms / query_norms[start : start + PAIRS, None]
        last = np.partition(rough, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(part), -2.0)
        # Products of whole matrices round differently from block to block.  The
        # cosines that count are summed pair by pair, so that equal vectors tie.
        q, v = np.nonzero(rough >= last[:, None] - 1e-9)
        exact = (part[q] * vectors[v]).sum(axis=1) / (query_norms[start + q] * norms[v])
        order = np.lexsort((ids[v], -exact, q))
        q, v, exact = q[order], v[order], exact[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        yield part_ids[q[rank < k]], ids[v[rank < k]], exact[rank < k]


def _table(found) -> pa.Table:
    found = list(found)
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 2 + [np.empty(0)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


_FOUND = "query_id long, vec_id long, score double"


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of the vectors that have a direction.

    Null vectors, zero vectors and vectors with null or non-finite components
    are left out, as are rows without an id and vectors whose length is not the
    usual one.  Of rows that repeat an id the smallest vector counts.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    sound = embeddings.where(
        F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0))
    sound = save(
        sound.select(F.col("vec_id").cast("long"), vector.alias("embedding")).groupBy("vec_id").agg(
            F.min("embedding").alias("embedding")), "vectors")
    usual = sound.agg(F.mode(F.size("embedding"), deterministic=True)).first()[0]
    return sound.where(F.size("embedding") == (usual or 0))


def distinct_vectors(vectors: DataFrame, is_query: Column) -> DataFrame:
    """One row per distinct vector: its smallest ``vec_id``, ``asked`` if any of its ids is a query, and ``copies``."""
    return save(vectors.groupBy("embedding").agg(
        F.min("vec_id").alias("vec_id"), F.max(is_query).alias("asked"), F.count("*").alias("copies")), "distinct-vectors")


def _ids_by_vector(vectors: DataFrame, distinct: DataFrame) -> DataFrame:
    """``vec_id, first_id``: every id with the smallest id of an equal vector."""
    repeated = distinct.where("copies > 1").select("embedding", F.col("vec_id").alias("first"))
    return save(vectors.join(repeated, "embedding", "left").select(
        "vec_id", F.coalesce("first", "vec_id").alias("first_id")), "vector-ids")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def fit_window(vectors: DataFrame, places: DataFrame, k: int, recall: float, sample: int) -> int:
    """Positions to each side of a query within which ``recall`` of the true neighbours lie on some curve."""
    chosen = vectors.where("asked").orderBy(F.xxhash64("vec_id")).limit(sample).collect()
    if not chosen:
        return 0
    queries, ids = np.array([r.embedding for r in chosen]), np.array([r.vec_id for r in chosen])

    def run(batches):
        for batch in slices(batches, BLOCK):
            if batch.num_rows:
                found = _nearest(queries, ids, _matrix(batch.column("embedding")), batch.column("vec_id").to_numpy(), k + 1)
                yield from _table(found).to_batches()

    true = _best(vectors.select("vec_id", "embedding").mapInArrow(run, _FOUND), k + 1).where("query_id <> vec_id")
    mine = places.select(F.col("vec_id").alias("query_id"), "curve", F.col("place").alias("query_place"))
    away = (
        true.join(places, "vec_id").join(mine, ["query_id", "curve"])
        .groupBy("query_id", "vec_id").agg(F.min(F.abs(F.col("place") - F.col("query_place"))).alias("away"))
    )
    return int(away.agg(F.percentile_approx("away", recall, 10_000)).first()[0] or 0)


def nearest_neighbours(embeddings: DataFrame, is_query: Column, k: int = 5, curves: int = 4,
                       recall: float = 0.97, sample: int = 200) -> DataFrame:
    """The ``k`` nearest vectors by cosine found for every query: ``query_id, rank, vec_id, score``.

    ``is_query`` is a condition on ``vec_id``; all usable vectors but the query
    itself are candidates.  Ties go to the smaller ``vec_id``.  The window is
    fitted on at most ``sample`` queries.
    """
    ship_package(embeddings.sparkSession)
    usable = usable_vectors(embeddings)
    vectors = distinct_vectors(usable, is_query)
    total = vectors.count()

    def key(batches):
        for batch in slices(batches, BLOCK):
            if batch.num_rows:
                matrix = _matrix(batch.column("embedding"))
                unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
                for curve in range(curves):
                    yield pa.RecordBatch.from_pydict({
                        "curve": pa.array([curve] * len(unit), pa.int32()),
                        "key": _curve_keys(unit, curve, curves).astype(np.int64), "vec_id": batch.column("vec_id")})

    keyed = vectors.select("vec_id", "embedding").mapInArrow(key, "curve int, key long, vec_id long")
    ordered = global_positions(keyed, [F.col("curve"), F.col("key"), F.col("vec_id")])
    places = save(ordered.select("curve", "vec_id", (F.col("position") - 1 - F.col("curve") * total).alias("place")), "curve-places")
    width = fit_window(vectors, places, k, recall, sample)

    # A task compares one block of vectors with the queries of one stretch of the curve.
    stretch = 50 * BLOCK
    placed = places.join(vectors, "vec_id")
    div = lambda column, by: F.floor(column / F.lit(by)).cast("long")
    begin = div(F.col("place"), BLOCK) * BLOCK
    blocks = placed.withColumn("block", div(F.col("place"), BLOCK)).withColumn(
        "stretch", F.explode(F.sequence(
            div(F.greatest(begin - width, F.lit(0)), stretch), div(F.least(begin + BLOCK + width, F.lit(total)), stretch))))
    queries = placed.toDF(*placed.columns).where("asked").withColumn("stretch", div(F.col("place"), stretch)).withColumn(
        "block", F.explode(F.sequence(
            div(F.greatest(F.col("place") - width, F.lit(0)), BLOCK),
            div(F.least(F.col("place") + width, F.lit(total - 1)), BLOCK))))

    def compare(asked: pa.Table, block: pa.Table) -> pa.Table:
        if not asked.num_rows or not block.num_rows:
            return _table([])
        return _table(_nearest(_matrix(asked["embedding"]), asked["vec_id"].to_numpy(),
                               _matrix(block["embedding"]), block["vec_id"].to_numpy(), k + 1))

    group = ["curve", "block", "stretch"]
    found = queries.groupBy(*group).cogroup(blocks.groupBy(*group)).applyInArrow(compare, _FOUND)

    # Of equal vectors, the k + 1 smallest ids can be among the k nearest of any query.
    ids = _ids_by_vector(usable, vectors)
    smallest = Window.partitionBy("first_id").orderBy("vec_id")
    candidates = ids.withColumn("n", F.row_number().over(smallest)).where(F.col("n") <= k + 1).drop("n")
    near = _best(found, k + 1).select("query_id", F.col("vec_id").alias("first_id"), "score").join(candidates, "first_id")
    ranked = _best(near.select("query_id", "vec_id", "score"), k + 1).groupBy(F.col("query_id").alias("first_id")).agg(
        F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("near"))
    others = F.slice(F.filter("near", lambda n: n["vec_id"] != F.col("query_id")), 1, k)
    answers = ids.where(is_query).select(F.col("vec_id").alias("query_id"), "first_id").join(ranked, "first_id")
    return answers.select("query_id", F.posexplode(others).alias("place", "near")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "near.vec_id", "near.score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector in a folder of tables."""
    embeddings = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_neighbours(embeddings, F.col("vec_id") % 50 == 0)
