"""Connected components of a link table, by alternating large-star and small-star steps.

Every step is a grouped minimum and a join on the node, so no neighbourhood is ever gathered
into one task.  Each round is written to the shared folder, which bounds the plan and lets
the job go on when executors are lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize, new_workspace


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The component of every node that has a link: columns ``node`` and ``component`` (the
    smallest node reachable).  ``links`` holds pairs of bigint nodes in either order; repeated
    pairs and pairs of a node with itself are allowed, and an empty table gives an empty one."""
    work = new_workspace(links.sparkSession, "components")
    high, low = F.greatest(a, b).alias("high"), F.least(a, b).alias("low")
    edges = materialize(links.where(F.col(a) != F.col(b)).select(high, low).distinct(), f"{work}/0")
    step = 0
    while True:
        step += 1
        after = materialize(_small_star(_large_star(edges)), f"{work}/{step}")
        same = _signature(after) == _signature(edges)
        edges = after
        if same:
            break
    stars = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    out = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
    return out.where("high != low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    own = least.select("high", F.col("least").alias("low"))
    return moved.where("high != low").union(own).distinct()


def _signature(edges: DataFrame) -> tuple:
    """Count and order-free hash of the links: equal when a round changed nothing."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())
