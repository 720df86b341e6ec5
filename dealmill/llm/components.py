"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected components in MapReduce and beyond", SoCC 2014. Duplicate clusters
are already close to star graphs and converge in one or two iterations. A path graph takes a
logarithmic number of iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from dealmill.llm.corpus import skew_aware_join, stage


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with the smallest id in its ``component``."""
    ordered_pairs = pairs.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    edges = stage(ordered_pairs.filter(col("high") != col("low")), "edges")
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges)), "edges")
    roots = edges.select(col("low").alias("high"), "low").distinct()
    return edges.unionByName(roots).toDF("node", "component")


def with_component_minimum(
    nodes: DataFrame, labels: DataFrame, column: str
) -> DataFrame:
    """Add the ``minimum`` of a column over each node's component; null for an isolated node."""
    labeled_nodes = nodes.select("node", column).join(labels, "node")
    minima = labeled_nodes.groupBy("component").agg(F.min(column).alias("minimum"))
    return nodes.join(
        skew_aware_join(labels, minima, "component").drop("component"), "node", "left"
    )


def _find_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("parent"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_parents = skew_aware_join(
        edges, _find_parents(edges).toDF("low", "parent"), "low", "left"
    )
    return edges_with_parents.select("high", coalesce("parent", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    child = when(col("low") == col("parent"), col("high")).otherwise(col("low"))
    edges_with_parents = skew_aware_join(edges, _find_parents(edges), "high")
    return edges_with_parents.select(
        child.alias("high"), col("parent").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("edges")
    )
    return not degrees.filter((col("is_high") == 1) & (col("edges") > 1)).count()
