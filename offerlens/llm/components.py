"""Connected components of a link table, by alternating star contraction.

Every round points each node's larger neighbours at its smallest neighbour
(large star), then each node's smaller neighbours at the smallest of them
(small star).  Both steps are a grouped minimum and a join, so no node's links
are gathered in one task, and the links end as stars around the smallest node
of each component after a number of rounds logarithmic in the component size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm.storage import stored


def _pointed(links: DataFrame) -> DataFrame:
    """Distinct links from the larger node ``u`` to the smaller node ``v``."""
    return (links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
            .where("u > v").distinct())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("u", "v").union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy(F.col("u").alias("v")).agg(F.min("v").alias("m"))
    return links.join(smallest, "v").select("u", F.least("v", "m").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(smallest.select("u", F.col("m").alias("v")))


def _summary(links: DataFrame):
    return links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node with a link to another node.

    ``a`` and ``b`` name the two long columns of ``links``; ``component`` is the
    smallest node reachable.  Links with a null end and links of a node to itself
    add nothing; without links the result is empty.
    """
    current = stored(_pointed(links.select(F.col(a).alias("u"), F.col(b).alias("v"))), "links")
    before = _summary(current)
    while before[0]:
        current = stored(_pointed(_small_star(_pointed(_large_star(current)))), "links")
        after = _summary(current)
        if after == before:
            break
        before = after
    smallest = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(smallest)
