"""Find the connected components of a graph.

Uses the alternating large-star and small-star algorithm from Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). In practice, the number of iterations is logarithmic in the length of the
longest path, and the edge count never increases.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phreatic.operators.skew import skew_safe_join
from phreatic.storage.scratch import stage


def group_by_shared_keys(
    df: DataFrame, node_column: str, key_columns: Sequence[str]
) -> DataFrame:
    """Map nodes transitively connected by shared keys to ``root``, the smallest node in their component.

    Roots and isolated nodes are omitted. Each node is linked to the smallest node with the same key, so a hot
    key produces one edge per node rather than one per pair. ``df`` is never broadcast: it is often the result
    of an explode, so the planner can severely underestimate its size.
    """
    shared_keys = (
        df.groupBy(*key_columns)
        .agg(F.min(node_column).alias("low"), F.max(node_column).alias("top"))
        .filter("low < top")
    )
    edges = skew_safe_join(df.hint("merge"), shared_keys, key_columns, "inner").select(
        F.col(node_column).alias("high"), "low"
    )
    return find_connected_components(edges.filter("high != low"), node_column)


def find_connected_components(input_edges: DataFrame, node_column: str) -> DataFrame:
    """Map each non-root node to ``root``, the smallest node in its connected component.

    Each row of ``input_edges`` holds two nodes, ``high`` and ``low``, with ``high > low``.
    """
    edges = stage(input_edges.select("high", "low").distinct(), "edges")
    while not _has_converged(edges):
        edges = stage(_small_star(stage(_large_star(edges), "edges")), "edges")
    return edges.select(F.col("high").alias(node_column), F.col("low").alias("root"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    edges_with_min = skew_safe_join(
        edges, _min_neighbours(edges).withColumnRenamed("high", "low"), ["low"]
    )
    return edges_with_min.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    edges_with_min = skew_safe_join(edges, _min_neighbours(edges), ["high"], "inner")
    return edges_with_min.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star, i.e. every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.bool_or("is_high").alias("is_leaf")
    )
    return degrees.filter("is_leaf AND degree > 1").isEmpty()
