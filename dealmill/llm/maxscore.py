"""Exact top-k inner-product search using MaxScore.

See Turtle and Flood, "Query evaluation: strategies and optimizations", 1995. Each dimension is a
term whose posting list holds every vector's weight in that dimension. Each term has an upper bound
on its score contribution. The terms with the lowest bounds, which together cannot exceed the
current k-th best score, are non-essential. Essential lists are traversed in full. The others are
probed in descending order of bound, only for vectors that can still enter the top k.

Vectors are partitioned into shards and queries into blocks, so a task holds one of each regardless
of the size of either table. The per-shard results are then merged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    transform,
    when,
)

from dealmill.llm import arrays
from dealmill.llm.corpus import read_corpus_table, stage
from dealmill.operators.rows import top_n
from dealmill.session import shuffle_partitions

VECTORS_PER_SHARD = 16_384
QUERIES_PER_BLOCK = 4_096
FIRST_SEGMENT_SIZE = 512
SEGMENT_GROWTH_FACTOR = 8


@dataclass(frozen=True)
class Segment:
    """Posting lists for a range of ids, one row per term, with bounds on each term's weights."""

    ids: np.ndarray
    postings: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> Segment:
        postings = np.ascontiguousarray(vectors.T)
        return cls(
            ids, postings, postings.min(1, initial=0), postings.max(1, initial=0)
        )

    def beating(
        self, query: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the vectors that score above ``threshold``."""
        upper_bounds = np.maximum(query * self.lowest, query * self.highest)
        terms = np.flatnonzero(query)
        terms = terms[np.argsort(upper_bounds[terms], kind="stable")]
        cumulative_bounds = np.cumsum(upper_bounds[terms])
        non_essential_count = np.searchsorted(
            cumulative_bounds, threshold, side="right"
        )

        essential_terms = terms[non_essential_count:]
        scores = np.einsum(
            "t,tv->v", query[essential_terms], self.postings[essential_terms]
        )
        candidates = np.arange(len(self.ids))
        for i in reversed(range(non_essential_count)):
            competitive = np.flatnonzero(scores > threshold - cumulative_bounds[i])
            candidates = candidates[competitive]
            term = terms[i]
            scores = scores[competitive] + query[term] * self.postings[term][candidates]
            if not len(candidates):
                break
        return self.ids[candidates[scores > threshold]], scores[scores > threshold]


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` of ``floor(scale * x)`` for each ``embedding``.

    A component that is null, non-finite or overflows 64 bits becomes null.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    quantized = transform(scaled, lambda x: when(F.abs(x) < 2.0**63, floor(x)))
    return embeddings.select("vec_id", quantized.alias("vector"))


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    vectors_per_shard: int = VECTORS_PER_SHARD,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return the top ``k`` hits per query: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to the
    smaller id, and a query never matches its own id. Rows with a null id, vector or component are
    skipped. Short and empty vectors are zero-padded. Duplicate rows count as separate queries or
    candidates. The result is empty if either input is empty. Raises an error if the weights are
    large enough that a score could overflow 62 bits.
    """
    blocks, block_count = _partition_vectors(queries, "block", queries_per_block)
    shards, shard_count = _partition_vectors(candidates, "shard", vectors_per_shard)

    def group_by_tile(df: DataFrame, replica_column: str, replica_count: int):
        replicated = df.withColumn(
            replica_column, explode(sequence(lit(0), lit(replica_count - 1)))
        )
        repartitioned = replicated.repartition(
            shuffle_partitions(df.sparkSession), "block", "shard"
        )
        return repartitioned.groupBy("block", "shard")

    hits = (
        group_by_tile(blocks, "shard", shard_count)
        .cogroup(group_by_tile(shards, "block", block_count))
        .applyInArrow(
            lambda block, shard: _search_tile(block, shard, k),
            "query_row bigint, query_id bigint, vec_id bigint, score bigint",
        )
    )
    top_hits = top_n(hits, k, [desc("score"), "vec_id"], within=["query_row"])
    return top_hits.select("query_id", col("position").alias("rank"), "vec_id", "score")


def run_top_k_search(
    spark: SparkSession, source: str, k: int = 5, query_stride: int = 50
) -> DataFrame:
    """Search all embeddings for neighbours of those whose id is divisible by ``query_stride``."""
    vectors = quantize(read_corpus_table(spark, source, "embeddings"))
    return top_k_search(vectors.filter(col("vec_id") % query_stride == 0), vectors, k)


def _partition_vectors(
    vectors: DataFrame, partition_column: str, rows_per_partition: int
) -> tuple[DataFrame, int]:
    """Return the valid rows with a row id and a hash partition id, and the partition count."""
    valid_vectors = vectors.filter(
        isnotnull("vec_id") & forall("vector", lambda x: x.isNotNull())
    )
    indexed = valid_vectors.select(
        monotonically_increasing_id().alias("row"),
        col("vec_id").cast("bigint"),
        col("vector").cast("array<bigint>"),
    )
    indexed = stage(indexed, "vectors")
    partition_count = indexed.count() // rows_per_partition + 1
    return (
        indexed.withColumn(partition_column, pmod(F.hash("row"), lit(partition_count))),
        partition_count,
    )


def _search_tile(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    shard = shard.sort_by("vec_id")
    queries = _to_matrix(block["vector"])
    vectors = _to_matrix(shard["vector"])
    dimensions = min(queries.shape[1], vectors.shape[1])
    queries = queries[:, :dimensions]
    vectors = vectors[:, :dimensions]
    if np.any(
        np.abs(queries) @ np.abs(vectors).max(0, initial=0).astype(float) >= 2.0**62
    ):
        raise OverflowError("scores may exceed 62 bits; quantize with a smaller scale")

    segments = _build_segments(shard["vec_id"].to_numpy(), vectors)
    query_rows = zip(block["row"].to_pylist(), block["vec_id"].to_pylist(), queries)
    hits = [
        (row_id, query_id, *hit)
        for row_id, query_id, query in query_rows
        for hit in _search_segments(segments, query, query_id, k)
    ]
    columns = np.array(hits, np.int64).reshape(-1, 4).T
    return pa.table(list(columns), names=["query_row", "query_id", "vec_id", "score"])


def _build_segments(ids: np.ndarray, vectors: np.ndarray) -> list[Segment]:
    """Build segments of increasing size, so small ones set the pruning threshold for large ones."""
    segments, start, end = [], 0, FIRST_SEGMENT_SIZE
    while start < len(ids):
        segments.append(Segment.of(ids[start:end], vectors[start:end]))
        start, end = end, end * SEGMENT_GROWTH_FACTOR
    return segments


def _search_segments(
    segments: list[Segment], query: np.ndarray, query_id: int, k: int
) -> list[tuple[int, int]]:
    """Return the top ``k`` (id, score) pairs across all segments, excluding ``query_id``.

    Segments are sorted by id, so a later vector must strictly exceed the k-th score.
    """
    ids = scores = np.empty(0, np.int64)
    for segment in segments:
        threshold = scores[-1] if len(scores) == k else np.iinfo(np.int64).min
        hit_ids, hit_scores = segment.beating(query, threshold)
        ids = np.concatenate([ids, hit_ids[hit_ids != query_id]])
        scores = np.concatenate([scores, hit_scores[hit_ids != query_id]])
        top_indices = np.argsort(-scores, kind="stable")[:k]
        ids = ids[top_indices]
        scores = scores[top_indices]
    return list(zip(ids.tolist(), scores.tolist()))


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    list_array = vectors.combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[arrays.owners(lengths), arrays.places(lengths)] = (
        list_array.flatten().to_numpy()
    )
    return matrix
