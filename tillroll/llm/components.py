"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import keep


def _nearest_to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node around it.

    The smallest neighbour comes from an aggregate that combines map-side and
    joins back by node, so a node with very many neighbours is never gathered
    in one task.
    """
    if larger_only:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = around.join(least, "a")
    if larger_only:
        moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``.

    ``component`` is the smallest node that can be reached. Alternates two
    steps that pull each node towards the smallest one around it until nothing
    moves; the number of rounds grows with the logarithm of the longest chain.
    """
    links = keep(links.where("a <> b").distinct(), "links")
    state = None
    while True:
        moved = _nearest_to_smallest(_nearest_to_smallest(links, True), False)
        links = keep(moved, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
