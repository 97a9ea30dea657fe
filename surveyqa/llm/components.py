"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyqa.llm.workers import save


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """Each (node, other) link with the smallest node that ``node`` touches."""
    smallest = links.groupBy("node").agg(F.min("other").alias("least"))
    return links.join(smallest, "node")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node; the root is the component's smallest node.

    ``links`` has integer columns ``node`` and ``other``; direction, repeats and
    links of a node to itself do not matter.  Every pass hangs the larger
    neighbours of each node on its smallest neighbour, then does the same for
    the smaller ones, until only stars are left: a number of passes that grows
    with the logarithm of the component's size.
    """
    pairs = save(
        links.where("node <> other")
        .select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct(),
        "links")
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == before or state[0] == 0:
            return pairs.select("node", F.col("other").alias("root")).unionByName(
                pairs.select(F.col("other").alias("node"), F.col("other").alias("root")).distinct())
        before = state
        both = pairs.unionByName(pairs.select(F.col("other").alias("node"), F.col("node").alias("other")))
        upper = (
            _smallest_neighbour(both).where("other > node")
            .select(F.col("other").alias("node"), F.least("node", "least").alias("other")).distinct()
        )
        lower = _smallest_neighbour(upper)
        pairs = save(
            lower.select("node", F.col("least").alias("other"))
            .unionByName(lower.where("other <> least").select(F.col("other").alias("node"), F.col("least").alias("other")))
            .distinct(),
            "links")
