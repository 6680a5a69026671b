"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations grows logarithmically, not linearly, with the length of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least

from tillhouse.operators.joins import join_aggregate
from tillhouse.scratch import Scratch


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its component's smallest node, the `root`.

    Roots and isolated nodes have no row of their own in the result.
    """
    scratch = Scratch(edge_list.sparkSession)
    src, dst = edge_list.columns
    edges = scratch.materialize(
        edge_list.where(col(src) != col(dst))
        .select(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
        .distinct()
    )
    while not _is_forest_of_stars(edges):
        edges = scratch.materialize(_small_star(_large_star(edges)))
    return edges.selectExpr("high AS node", "low AS root")


def _min_neighbour(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy(col("high").alias(key)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        join_aggregate(edges, _min_neighbour(edges, "low"), ["low"])
        .selectExpr("high", "coalesce(lowest, low) AS low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    return (
        join_aggregate(edges, _min_neighbour(edges, "high"), ["high"])
        .selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")
        .distinct()
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check for convergence: every node with an edge to a smaller node has no other edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
    nodes = endpoints.groupBy("node").agg(
        expr("any(points) AND count(*) > 1").alias("unsettled")
    )
    return nodes.where("unsettled").isEmpty()
