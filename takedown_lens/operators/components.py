"""Connected components of a graph given as a table of links.

Alternating star steps: a large-star step points every larger neighbour of a
node at the node's smallest neighbour, a small-star step does the same for
its smaller neighbours.  Both keep the components and shrink the longest
path by a constant factor, so a chain of n nodes needs about log(n) rounds.
Each step is one aggregation and one join on the node; no neighbourhood is
ever gathered, so a node may have any number of links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takedown_lens.session import checkpoint_dir


def _large_star(links: DataFrame) -> DataFrame:
    """Per node, link its larger neighbours to its smallest neighbour."""
    both = links.unionAll(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    hubs = both.groupBy("high").agg(F.min("low").alias("hub"))
    pointed = both.where(F.col("low") > F.col("high")).join(hubs, "high").select(
        F.col("low").alias("high"), F.least("hub", "high").alias("low")
    )
    return pointed.distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Per node, link its smaller neighbours and itself to the smallest one."""
    hubs = links.groupBy("high").agg(F.min("low").alias("hub"))
    pointed = (
        links.join(hubs, "high").where(F.col("low") != F.col("hub")).select(F.col("low").alias("high"), F.col("hub").alias("low"))
    )
    return pointed.unionAll(hubs.select("high", F.col("hub").alias("low"))).distinct()


def _digest(links: DataFrame) -> tuple:
    """Row count and order-free hash sum: equal digests mean equal links."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node that has a link to another node;
    the component is its smallest node.

    Links are undirected; repeated links, links from a node to itself and
    links with a null end are allowed and change nothing.  Runs until a round
    changes no link, with a reliable checkpoint per round.
    """
    checkpoint_dir(links.sparkSession)
    stars = (
        links.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
        .distinct()
        .checkpoint()
    )
    before = _digest(stars)
    while before[0]:
        stars = _small_star(_large_star(stars)).checkpoint()
        after = _digest(stars)
        if after == before:
            break
        before = after
    roots = stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(roots)
