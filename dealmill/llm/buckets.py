"""Find connected components among items that share hash buckets, without enumerating all pairs.

Each member is first compared only with its bucket's most central member, which clusters
near-duplicates in linear time. A bucket whose members then belong to one component is resolved.
In the remaining buckets, members of different components are compared only where exact bounds
allow a link. The components are the same as those from comparing all pairs in every bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
)

from dealmill.llm import arrays, parcels
from dealmill.llm.components import find_connected_components
from dealmill.llm.corpus import skew_aware_join, stage
from dealmill.session import shuffle_partitions

MEMBERS_PER_SLICE = 256
ENTRIES_PER_SHARD = 1_000_000


def find_shared_bucket_members(items: DataFrame, buckets_per_item: int) -> DataFrame:
    """Return one row per ``node`` and ``bucket`` that it shares with another node.

    Expects ``node``, ``size`` and ``buckets``; a node may appear more than once. Nearly all buckets
    are singletons, so entries are shuffled as packed messages and only shared ones become rows.
    A node's ``centrality`` is the total size of its shared buckets.
    """
    router = parcels.MessageRouter(
        items.count() * buckets_per_item // ENTRIES_PER_SHARD + 1
    )
    node_buckets = items.select("node", "size", "buckets")
    messages = node_buckets.mapInArrow(
        partial(_route_bucket_entries, router), parcels.MESSAGE_SCHEMA
    )
    shared_entries = router.collect_rows(
        _filter_shared_entries, "bucket bigint, node bigint, size bigint", [messages]
    )
    return with_centrality(stage(shared_entries.distinct(), "entries"))


def with_centrality(entries: DataFrame) -> DataFrame:
    """Add ``centrality``, the total size of a node's buckets, to distinct (bucket, node) rows."""
    centrality = F.sum("count").over(Window.partitionBy("node"))
    members = skew_aware_join(entries, entries.groupBy("bucket").count(), "bucket")
    return stage(members.withColumn("centrality", centrality).drop("count"), "members")


def find_linked_components(
    members: DataFrame,
    is_candidate: Callable[[Column, Column], Column],
    verify_pairs: Callable[[DataFrame], DataFrame],
    refine_buckets: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the ``component`` of every ``node`` that is linked to another.

    ``is_candidate`` is a cheap necessary condition on two structs with ``size`` and ``reach``, an
    upper bound on a node's overlap with another node paired with it in this bucket.
    ``verify_pairs`` filters candidate pairs (``a``, ``b``) to those that are actually linked.
    ``refine_buckets`` may reassign the members of unresolved buckets, given their ``component``,
    to finer buckets, and must preserve all links.
    """
    members = members.withColumn("reach", col("size"))
    labels = find_connected_components(
        verify_pairs(
            _distinct_candidate_pairs(
                _with_bucket_representatives(members), is_candidate
            )
        )
    )

    labeled_members = members.join(labels, "node", "left")
    unresolved = _find_unresolved_members(
        labeled_members.withColumn("component", coalesce("component", "node"))
    )
    if refine_buckets and unresolved.count():
        unresolved = _find_unresolved_members(
            stage(refine_buckets(unresolved), "refined")
        )
    if not unresolved.count():
        return labels
    cross_component_edges = verify_pairs(
        _distinct_candidate_pairs(_pair_across_groups(unresolved), is_candidate)
    )
    return find_connected_components(
        cross_component_edges.select("a", "b").union(labels)
    )


def _route_bucket_entries(
    post: parcels.MessageRouter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route entries to shards, sending a bucket's own shard one entry per batch to avoid skew.

    The bucket's other entries in the batch are already known to be shared, so can go to any shard.
    """
    for sender_id, batch in zip(
        parcels.generate_sender_ids(), _coalesce_batches(batches)
    ):
        batch = batch.take(np.unique(batch["node"].to_numpy(), return_index=True)[1])
        row_indices = arrays.owners(batch["buckets"].value_lengths().to_numpy())
        bucket = batch["buckets"].flatten().to_numpy()
        node, size = (batch[name].to_numpy()[row_indices] for name in ("node", "size"))
        is_representative, is_shared = _flag_bucket_entries(bucket, node)
        target_shards = np.where(is_representative, bucket, bucket ^ node) % post.shards
        columns = (target_shards, bucket, node, size, is_shared)
        messages = post.scatter(
            "entries", *[column[is_representative | is_shared] for column in columns]
        )
        yield parcels.to_record_batch(messages, sender_id)


def _filter_shared_entries(inbox: parcels.Inbox) -> pa.Table:
    bucket, node, size, is_shared_in_batch = inbox.columns("entries")
    entries = pa.table({"bucket": bucket, "node": node, "size": size.astype(np.int64)})
    return entries.filter(is_shared_in_batch | _flag_bucket_entries(bucket, node)[1])


def _flag_bucket_entries(
    bucket: np.ndarray, node: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: one entry per bucket, and all entries in buckets with multiple nodes."""
    _, bucket_indices = np.unique(bucket, return_inverse=True)
    representatives = np.empty(len(bucket), np.int64)
    representatives[bucket_indices] = np.arange(len(bucket))
    has_multiple_nodes = np.zeros(len(bucket), dtype=bool)
    has_multiple_nodes[
        bucket_indices[node != node[representatives[bucket_indices]]]
    ] = True
    return (
        representatives[bucket_indices] == np.arange(len(bucket)),
        has_multiple_nodes[bucket_indices],
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, entry_count = [], 0
    for batch in batches:
        buffer = [*buffer, batch]
        entry_count = entry_count + len(batch["buckets"].flatten())
        if entry_count >= ENTRIES_PER_SHARD:
            yield pa.concat_batches(buffer)
            buffer, entry_count = [], 0
    if entry_count:
        yield pa.concat_batches(buffer)


def _node_attributes(members: DataFrame) -> Column:
    """Return a struct of the node's attributes, excluding bucket and component bookkeeping."""
    return struct(
        *members.drop("bucket", "centrality", "component", "main", "slices").columns
    )


def _with_bucket_representatives(members: DataFrame) -> DataFrame:
    attributes = _node_attributes(members)
    most_central = max_by(attributes, struct("centrality", -col("node")))
    representatives = members.groupBy("bucket").agg(most_central.alias("other"))
    return skew_aware_join(
        members.select("bucket", attributes.alias("one")), representatives, "bucket"
    )


def _find_unresolved_members(labeled_members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components, with the largest as ``main``."""
    bucket_stats = (
        labeled_members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            count("*").alias("groups"),
            max_by("component", struct("count", "component")).alias("main"),
            ceil(F.sum("count") / MEMBERS_PER_SLICE).alias("slices"),
        )
    )
    unresolved_buckets = bucket_stats.filter(col("groups") > 1).drop("groups")
    return stage(
        skew_aware_join(labeled_members, unresolved_buckets, "bucket"), "unsettled"
    )


def _pair_across_groups(unresolved: DataFrame) -> DataFrame:
    """Pair members outside ``main`` with their bucket's other components, using a salted join."""
    minority_members = unresolved.filter(col("component") != col("main")).select(
        "bucket",
        explode(sequence(lit(0), col("slices") - 1)).alias("slice"),
        col("component").alias("own_component"),
        _node_attributes(unresolved).alias("one"),
    )
    salted_members = unresolved.select(
        "bucket",
        pmod(F.hash("node"), "slices").alias("slice"),
        "component",
        "main",
        _node_attributes(unresolved).alias("other"),
    )
    # Cost scales with pair count rather than input size, so AQE must not coalesce these partitions.
    join_keys = ["bucket", "slice"]
    partition_count = shuffle_partitions(unresolved.sparkSession)
    pairs = minority_members.repartition(partition_count, *join_keys).join(
        salted_members.repartition(partition_count, *join_keys), join_keys
    )
    return pairs.filter("component = main OR own_component < component")


def _distinct_candidate_pairs(
    pairs: DataFrame, is_candidate: Callable[[Column, Column], Column]
) -> DataFrame:
    left, right = col("one"), col("other")
    candidates = pairs.filter(
        (left["node"] != right["node"]) & is_candidate(left, right)
    )
    endpoints = (left["node"], right["node"])
    return candidates.select(
        least(*endpoints).alias("a"), greatest(*endpoints).alias("b")
    ).distinct()
