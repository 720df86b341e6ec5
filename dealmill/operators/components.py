"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020. In each pass
every node merges into the node with the lowest hash among itself and its neighbours. This removes
a constant fraction of the nodes regardless of graph topology, so even a long chain takes a
logarithmic number of passes, each on a smaller graph than the last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from dealmill.operators.joins import lookup_join
from dealmill.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected edge list with bigint columns ``a`` and ``b``.

    Returns ``node`` and ``component`` for every node connected to another. The label is one of the
    component's nodes and is deterministic across runs.
    """
    edges = materialize(_deduplicate_edges(edges), "edges")
    mappings = []
    while not edges.isEmpty():
        mapping = materialize(
            _choose_merge_targets(edges, seed=len(mappings)), "merges"
        )
        mappings.append(mapping)
        edges = materialize(
            _deduplicate_edges(_contract_edges(edges, mapping)), "edges"
        )
    if not mappings:
        return edges.toDF("node", "component")

    labels = mappings.pop()
    while mappings:
        final_labels = labels.toDF("component", "final")
        joined = lookup_join(
            mappings.pop(), final_labels, "component", "left", spread_by="node"
        )
        labels = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
        labels = materialize(labels, "labels")
    return labels


def with_component_totals(
    nodes: DataFrame,
    key: str,
    edges: DataFrame,
    agg_exprs: Sequence[Column],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return each node's ``key`` and ``keep`` columns, plus ``agg_exprs`` over its component.

    An isolated node forms its own component.
    """
    labels = connected_components(edges).withColumnRenamed("node", key)
    members = nodes.join(labels, key, "left").withColumn(
        "component", coalesce("component", key)
    )
    members = materialize(members, "members")
    component_totals = members.groupBy("component").agg(*agg_exprs)
    projected = members.select(key, *keep, "component")
    return lookup_join(projected, component_totals, "component", spread_by=key).drop(
        "component"
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate undirected edges."""
    non_loops = edges.filter(col("a") != col("b"))
    return non_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node: str):
        return xxhash64(lit(seed), node)

    min_hash_node = when(hash_node("a") <= hash_node("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_hash_node.alias("target")
    )
    return candidates.groupBy("node").agg(
        min_by("target", hash_node("target")).alias("component")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    a_mapped = lookup_join(edges, mapping.toDF("a", "new_a"), "a", spread_by="b")
    both_mapped = lookup_join(
        a_mapped, mapping.toDF("b", "new_b"), "b", spread_by="a", profile=edges
    )
    return both_mapped.select(col("new_a").alias("a"), col("new_b").alias("b"))
