"""Connected components using alternating large-star and small-star passes.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A chain of n
edges converges in about log n passes, and the number of edges never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from tillbook.operators.relational import join_skewed_summary
from tillbook.sources.folders import materialize


def connected_components(edge_list: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return (``node``, ``component``) rows, where each component is identified by its smallest node.

    Isolated nodes and the smallest node of each component get no output row.
    """
    edges = edge_list.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    edges = materialize(edges.where("high <> low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges.toDF("node", "component")


def _min_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour = _min_neighbour(edges).withColumnRenamed("high", "low")
    return join_skewed_summary(edges, min_neighbour, "low", "left").selectExpr(
        "high", "coalesce(smallest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_skewed_summary(edges, _min_neighbour(edges), "high")
    return joined.selectExpr("if(low = smallest, high, low) AS high", "smallest AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    node_status = endpoints.groupBy("node").agg(
        expr("bool_or(points_down) AND count(*) > 1 AS unsettled")
    )
    return node_status.where("unsettled").isEmpty()
