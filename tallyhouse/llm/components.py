"""Connected components of a large graph, without gathering it anywhere.

Each round points every node at the smallest neighbour it knows: first its
larger neighbours (large star), then its smaller ones (small star). The
edges left when a round changes nothing are (node, smallest node reachable).
Rounds grow with the logarithm of the graph, and every minimum is combined
before its shuffle, so a node with very many links is reduced in every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import checkpointed



def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.min("low").alias("least"))
    return (
        both.join(least, "node")
        .where(F.col("low") > F.col("node"))
        .select(F.col("low").alias("node"), F.least("node", "least").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("low").alias("least"))
    moved = edges.join(least, "node").where(F.col("low") > F.col("least"))
    return (
        moved.select(F.col("low").alias("node"), F.col("least").alias("low"))
        .unionByName(least.withColumnRenamed("least", "low"))
        .distinct()
    )


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node but the smallest of its component.

    ``links`` has two columns of one ordered type, in any order and with any
    repeats; loops and links with a null end are ignored. A component is
    named by its smallest node, which itself has no row.
    """
    a, b = links.columns
    edges = checkpointed(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
        .distinct()
    )
    seen = _fingerprint(edges)
    while seen[0]:
        edges = checkpointed(_small_star(_large_star(edges)))
        now = _fingerprint(edges)
        if now == seen:
            break
        seen = now
    return edges.select("node", F.col("low").alias("component"))
