"""Connected components of a graph given by its edges.

Large-star and small-star steps alternate: each links a node's neighbours to the smallest node
among them, until every component is a star around its smallest node.  A step is an aggregate
and a join on nodes, so no neighbourhood is ever gathered, and the number of rounds grows with
the logarithm of the largest component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotspot_analytics.llm.common import materialize


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """``edges`` has u > v.  Large: link greater neighbours to the node's minimum; else the smaller."""
    if large:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("n"), F.least("u", "m").alias("m"))
        # The edge (n, greater) becomes (greater, least of n).
        moved = edges.join(least, edges.v == least.n).select("u", F.col("m").alias("v"))
    else:
        least = edges.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("n"), "m")
        # The edge (n, smaller) becomes (smaller, least of n); n itself links to the least.
        moved = edges.join(least, edges.u == least.n).select(F.col("v").alias("u"), F.col("m").alias("v"))
        moved = moved.unionByName(least.select(F.col("n").alias("u"), F.col("m").alias("v")))
    return moved.where("u != v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (two columns of one type), root the smallest node.

    Loops and repeated edges do not matter; edges with a null end are left out.
    """
    a, b = edges.columns
    now = materialize(edges.where(F.col(a) != F.col(b))
                      .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    state = None
    while True:
        sums = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(sums) == state:
            return now.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = tuple(sums)
        now = materialize(_star(_star(now, large=True), large=False))
