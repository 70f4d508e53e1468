"""Connected components.

Each iteration sets every node's parent to its minimum neighbour, repoints the node to its grandparent,
and moves its other edges to the parents of their endpoints: the connect, shortcut and alter steps of Liu and
Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components" (2019). At convergence, every
component is a star rooted at its minimum node. Paths shrink by a constant factor per iteration, and the
edge count never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from gondola.operators.joins import join_lookup
from gondola.sources.scratch import materialize, materialize_and_clean_up


def build_edges_to_min_node(df: DataFrame, node_col: str, group_col: str) -> DataFrame:
    """Connect nodes that share a ``group_col`` value, with one edge from each to the minimum instead of one per pair."""
    df = df.select(group_col, node_col)
    min_nodes = df.groupBy(group_col).agg(F.min(node_col).alias("_lowest"))
    return join_lookup(df, min_nodes, group_col).select(node_col, "_lowest")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Order the first two columns as ``high`` and ``low``, and drop self-loops and edges with a null endpoint."""
    endpoint_cols = edges.columns[:2]
    other_cols = edges.columns[2:]
    ordered = edges.select(
        F.greatest(*endpoint_cols).alias("high"),
        F.least(*endpoint_cols).alias("low"),
        *other_cols,
    )
    return ordered.filter(F.col("high") != F.col("low"))


def _rewire_edges(edges: DataFrame) -> DataFrame:
    """Run one iteration and return the edges, flagging those that changed as ``moved``."""
    # Both sides of the joins are materialized, so AQE can split the skewed partitions of high-degree nodes.
    parents = materialize(edges.groupBy("high").agg(F.min("low").alias("parent")))
    joined = edges.join(parents, "high", "left").join(
        parents.toDF("low", "beyond"), "low", "left"
    )
    is_parent_edge = F.col("low") == F.col("parent")
    rewired = joined.select(
        F.when(is_parent_edge, F.col("high"))
        .otherwise(F.col("parent"))
        .alias("one_end"),
        F.coalesce("beyond", "low").alias("other_end"),
        (~is_parent_edge | F.col("beyond").isNotNull()).alias("moved"),
    )
    return (
        _canonicalize_edges(rewired)
        .groupBy("high", "low")
        .agg(F.bool_or("moved").alias("moved"))
    )


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Iterate until each non-root node has a single edge to the minimum node of its component."""
    rewired = _canonicalize_edges(edges).distinct().withColumn("moved", F.lit(True))
    while True:
        observation = Observation()
        edges = materialize(
            rewired.observe(observation, F.bool_or("moved").alias("moved")).drop(
                "moved"
            )
        )
        if not observation.get["moved"]:
            return edges
        rewired = _rewire_edges(edges)


def with_components(
    nodes: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add the component ID as ``output_col``: the minimum node reachable over the two-column ``edges``."""
    stars = materialize_and_clean_up(
        nodes.sparkSession, lambda: _contract_to_stars(edges)
    )
    joined = nodes.join(stars.toDF(node_col, output_col), node_col, "left")
    return joined.select(
        *nodes.columns, F.coalesce(output_col, node_col).alias(output_col)
    )
