"""A random forest classifier, trained with MLlib and scored with built-in Spark expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    isnotnull,
    lit,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from dealmill.llm.corpus import let

MAX_TRAINING_ROWS = 100_000

_NODE = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


class Node(NamedTuple):
    """A split with threshold ``value``, or a leaf that predicts ``value`` and points to itself."""

    feature: int
    value: float
    lower: int
    upper: int


@dataclass(frozen=True)
class Forest:
    nodes: list[Node]
    roots: list[int]
    depth: int

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        trees: int = 25,
        max_depth: int = 10,
        max_rows: int = MAX_TRAINING_ROWS,
        seed: int = 0,
    ) -> Forest:
        """Train a forest to predict the boolean ``label`` from the ``features`` array.

        Rows with a null label are dropped. The rest are sampled by hash to at most ``max_rows``.
        """
        sample = (
            examples.filter(isnotnull("label"))
            .orderBy(xxhash64(lit(seed), *examples.columns))
            .limit(max_rows)
            .select(
                array_to_vector("features").alias("features"),
                col("label").cast("double"),
            )
            .persist()
        )
        try:
            if not sample.count():
                raise ValueError("there are no labelled rows to learn from")
            classifier = RandomForestClassifier(
                numTrees=trees,
                maxDepth=max_depth,
                featureSubsetStrategy="0.5",
                maxBins=64,
                seed=seed,
            )
            node_matches = _NODE.finditer(classifier.fit(sample).toDebugString)
        finally:
            sample.unpersist()
        nodes = []
        return cls(
            nodes, [_parse_tree(node_matches, nodes) for _ in range(trees)], max_depth
        )

    def vote_share(self, features: Column) -> Column:
        """Return the fraction of trees that predict the positive class.

        Nodes are encoded as a few array literals to keep the query plan small.
        """
        field_types = "int", "double", "int", "int"
        arrays = map(_array_literal, zip(*self.nodes), field_types)
        fields = [array.alias(name) for array, name in zip(arrays, Node._fields)]
        levels = _array_literal(range(self.depth), "int")
        roots = _array_literal(self.roots, "int")

        def count_votes(nodes: Column) -> Column:
            def select_child(index: Column, _: Column) -> Column:
                is_lower = features[nodes["feature"][index]] <= nodes["value"][index]
                return when(is_lower, nodes["lower"][index]).otherwise(
                    nodes["upper"][index]
                )

            leaves = transform(
                roots, lambda root: aggregate(levels, root, select_child)
            )
            return aggregate(
                leaves, lit(0.0), lambda acc, leaf: acc + nodes["value"][leaf]
            )

        return let(struct(*fields), count_votes) / len(self.roots)


def _parse_tree(node_matches: Iterator[re.Match], nodes: list[Node]) -> int:
    """Parse the next subtree of MLlib's debug string into ``nodes`` and return its root index."""
    feature, threshold, prediction = next(node_matches).groups()
    if prediction:
        nodes.append(Node(0, float(prediction), len(nodes), len(nodes)))
    else:
        children = _parse_tree(node_matches, nodes), _parse_tree(node_matches, nodes)
        nodes.append(Node(int(feature), float(threshold), *children))
    return len(nodes) - 1


def _array_literal(values: Iterable[float], kind: str) -> Column:
    return split(lit(" ".join(map(str, values))), " ").cast(f"array<{kind}>")
