"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.llm.common import stored


def _least(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("node").agg(F.min("other").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component``: the smallest id reachable from each linked node.

    ``links`` has two columns of ids, in either order and with repeats; rows
    with a null say nothing. Smallest nodes of components are left out, and so
    are nodes without links.

    Each round points all neighbours of a node at the smallest of them, first
    those larger than the node, then those smaller, until every component is a
    star around its smallest node. The number of rounds grows with the
    logarithm of the largest component, pairs never outnumber the links, and
    each round is stored, so that lost executors cost one round at most.
    """
    a, b = links.columns
    pairs = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("other")
    )
    pairs, before = stored(pairs.distinct(), "component-links"), None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).head()
        if state == before or state[0] == 0:
            return pairs.select("node", F.col("other").alias("component"))
        before = state
        both = pairs.unionByName(pairs.select(F.col("other").alias("node"), F.col("node").alias("other")))
        nearest = _least(both).select("node", F.least("node", "least").alias("least"))
        larger = both.where(F.col("other") > F.col("node")).join(nearest, "node")
        larger = larger.select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        parents = _least(larger)
        smaller = larger.join(parents, "node").where(F.col("other") != F.col("least"))
        pairs = smaller.select(F.col("other").alias("node"), F.col("least").alias("other")).unionByName(
            parents.select("node", F.col("least").alias("other"))
        )
        pairs = stored(pairs.distinct(), "component-links")
