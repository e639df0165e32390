"""Connected components of large graphs: distributed union-find with DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """Rows ``(node, component)`` for every node of ``links``, a component being named by its smallest node.

    ``links`` has two columns of one ordered type; direction, repeats and links of a node to itself don't matter, and
    links with a null are ignored. Each round hangs all neighbours of a node on the smallest one, first those above the node
    and then those below it, so that every component ends as a star. The number of rounds grows with the logarithm of
    the size of the largest component, and each round is stored, so a lost executor repeats one round at most.
    """
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    nodes = links.select(F.explode(F.array("high", "low")).alias("node")).distinct()
    stars, before = written(links.distinct(), "components"), None
    while True:
        stars = written(_hang_lower(_hang_higher(stars)), "components")
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return nodes.join(stars, F.col("node") == F.col("high"), "left").select("node", F.coalesce("low", "node").alias("component"))


def _hang_higher(links: DataFrame) -> DataFrame:
    """Link each node's higher neighbours with the smallest of its neighbours and itself."""
    both = links.select(F.col("high").alias("at"), F.col("low").alias("to")).union(links.select("low", "high"))
    least = both.groupBy("at").agg(F.min("to").alias("least"))
    return (both.where(F.col("to") > F.col("at")).join(least, "at")
            .select(F.col("to").alias("high"), F.least("at", "least").alias("low")).distinct())


def _hang_lower(links: DataFrame) -> DataFrame:
    """Link each node and its lower neighbours with the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    lower = links.join(least, "high").where(F.col("low") != F.col("least")).select(F.col("low").alias("high"), F.col("least").alias("low"))
    return lower.union(least).distinct()
