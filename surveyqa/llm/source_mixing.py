"""Mix the documents of several sources to target weights.

Every document has a fixed random draw.  Summing words per source and bucket of
the draw gives a histogram in which the bucket that reaches the source's budget
is found; only that bucket is cut finer.  The mix is then a plain filter on the
draw: nothing is sorted, and a larger budget always keeps what a smaller one took.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveyqa.llm.workers import WORD, free_name, read_documents, save

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
BUCKET_BITS = 12  # a source has 4096 buckets, and the boundary one 4096 finer ones
DRAW_BITS = 48
_FINE = DRAW_BITS - 2 * BUCKET_BITS


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def draw(doc_id: Column, text: Column) -> Column:
    """A document's place in the mixing order: only equal documents tie."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, text), 64 - DRAW_BITS)


def source_targets(rows: DataFrame, weights: Sequence[int] = WEIGHTS) -> DataFrame:
    """``source, source_size, target`` from rows with ``source`` and ``size``.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    all words by weight.  No target exceeds ``MAX_COPIES`` times its source;
    the excess goes to the others by weight.  In order of cap per weight, the
    level that every uncapped source reaches is the highest of the levels found
    by capping the sources before each one.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double")
    ).withColumn("most", F.col("source_size") * F.lit(float(MAX_COPIES)))
    by_cap = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("most").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (F.sum("source_size").over(Window.partitionBy()) - before) / F.sum("weight").over(
        by_cap.rowsBetween(0, Window.unboundedFollowing))
    levelled = weighed.withColumn("level", level).withColumn("level", F.max("level").over(Window.partitionBy()))
    return levelled.select("source", "source_size", F.least("most", F.col("weight") * F.col("level")).alias("target"))


def _running(rows: DataFrame, bucket: Column, *keep: str) -> DataFrame:
    """Words per source and bucket, with the sum up to and including the bucket."""
    sums = rows.groupBy("source", *keep, bucket.alias("bucket")).agg(F.sum("size").alias("words"))
    upto = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    return sums.withColumn("upto", F.sum("words").over(upto))


def _same(other: str) -> Column:
    return F.col("source").eqNullSafe(F.col(other))


def _cut(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """``source, cut, left``: the words of ``rows`` with a draw under the cut fill the budget but for ``left``.

    The cut is an edge of a fine bucket, the last one that stays within the budget.
    """
    top = DRAW_BITS - BUCKET_BITS
    coarse = _running(rows, F.shiftright("draw", top))
    edges = save(
        coarse.join(budgets.select(F.col("source").alias("edge_source"), "budget"), _same("edge_source"))
        .where("upto > budget and upto - words <= budget")
        .select("edge_source", F.col("bucket").alias("edge"),
                (F.col("budget") - F.col("upto") + F.col("words")).alias("rest")), "mixing-edges")
    inside = rows.join(edges, _same("edge_source") & (F.shiftright("draw", top) == F.col("edge"))).select("source", "size", "draw", "edge", "rest")
    within = F.max(F.when(F.col("upto") <= F.col("rest"), F.struct("upto", "bucket")))
    return _running(inside, F.shiftright("draw", _FINE), "edge", "rest").groupBy("source", "edge", "rest").agg(
        within.alias("last")
    ).select(
        "source",
        F.coalesce(F.shiftleft(F.col("last.bucket") + 1, _FINE), F.shiftleft("edge", top)).alias("cut"),
        (F.col("rest") - F.coalesce("last.upto", F.lit(0))).alias("left"))


def is_taken(cuts: Column, draw: Column, size: Column) -> Column:
    """Whether a document is among those that get one copy more than the others.

    The first cut takes documents of any size, the later ones only those with
    words that fit.  A source whose whole copies fill its target takes no more.
    """
    def within(cut: Column, turn: Column) -> Column:
        return (draw < cut["below"]) & (size <= cut["most"]) & ((turn == 0) | (size > 0))

    return F.exists(F.transform(cuts, within), lambda taken: taken)


def mixing_plan(rows: DataFrame, weights: Sequence[int] = WEIGHTS, rounds: int = 3) -> DataFrame:
    """One row per source: its size and target, the ``copies`` every document gets, and the ``cuts``.

    ``rows`` has ``source``, ``size`` and ``draw``.  What whole copies leave of
    the target is a budget for one copy more of some documents.  The first cut
    takes documents of any size.  What is then left is less than the next
    document, so it is offered to the smaller documents after the cut, and so
    on: this matters for sources of few documents.
    """
    copies = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))  # a source can be without words
    plan = save(
        source_targets(rows, weights).withColumn("copies", copies.cast("int"))
        .withColumn("budget", F.col("target") - F.col("copies") * F.col("source_size"))
        .withColumn("cuts", F.array().cast("array<struct<below: bigint, most: double>>")), "mixing-plan")
    open_rows = rows.where("size > 0")
    for turn in range(rounds):
        if turn:
            open_rows = rows.where("size > 0").join(plan.withColumnRenamed("source", "of"), _same("of")).where(
                (F.col("size") <= F.col("budget")) & ~is_taken(F.col("cuts"), F.col("draw"), F.col("size"))
            ).select("source", "size", "draw")
        cuts = _cut(open_rows, plan).withColumnRenamed("source", "of")
        most = F.lit(float("inf")) if not turn else F.col("budget")
        # Without a cut, all that was offered fits and is taken; a source without words offers nothing.
        everything = F.when(F.col("source_size") > 0, F.lit(1 << DRAW_BITS)).otherwise(F.lit(0))
        below = F.when(F.col("budget") > 0, F.coalesce("cut", everything)).otherwise(0)
        cut = F.struct(below.alias("below"), most.alias("most"))
        plan = save(
            plan.join(cuts, _same("of"), "left").select(
                "source", "source_size", "target", "copies",
                F.coalesce("left", F.lit(0.0)).alias("budget"),
                F.concat("cuts", F.array(cut)).alias("cuts")), "mixing-plan")
    return plan.drop("budget")


def sized_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size`` (words; null text has none) and ``draw`` of every document, saved once."""
    return save(docs.select(F.col("doc_id").cast("long"), "source", n_words(F.col("text")).alias("size"),
                            draw(F.col("doc_id"), F.col("text")).alias("draw")), "document-sizes")


def mix_documents(docs: DataFrame, weights: Sequence[int] = WEIGHTS) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken.

    Documents without words follow the same draw.  A source without any words
    gives nothing.  Repeated rows are taken or left together.
    """
    plan = mixing_plan(sized_documents(docs), weights)
    names = {c: free_name(docs, f"mix_{c}") for c in ("source", "copies", "cuts", "copy")}
    plan = plan.select(*[F.col(c).alias(names[c]) for c in ("source", "copies", "cuts")])
    more = is_taken(F.col(names["cuts"]), draw(F.col("doc_id").cast("long"), F.col("text")), n_words(F.col("text")))
    copies = F.col(names["copies"]) + more.cast("int")
    return (
        docs.join(plan, _same(names["source"]))
        .withColumn(names["copy"], F.explode(F.array_repeat(F.lit(1), copies)))
        .select(*docs.columns)
    )


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from every document in a folder of tables."""
    rows = sized_documents(read_documents(spark, tables_dir))
    plan = mixing_plan(rows)
    taken = F.col("size") * (F.col("copies") + is_taken(F.col("cuts"), F.col("draw"), F.col("size")).cast("int"))
    return rows.join(plan.withColumnRenamed("source", "of"), _same("of")).select(
        "doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))
