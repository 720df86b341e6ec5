"""Near-duplicate document detection with circulant MinHash.

See Li and Li, "C-MinHash: improving minwise hashing with circulant permutation", ICML 2022. An
initial permutation maps a document's shingles to positions on a ring. Element ``k`` of the
signature is the minimum, over those positions, of a second permutation shifted by ``k``. Signature
bands are hashed into LSH buckets, and every match is verified against the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    isnull,
    least,
    min_by,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)

from dealmill.llm import arrays
from dealmill.llm.buckets import find_shared_bucket_members, find_linked_components
from dealmill.llm.components import with_component_minimum
from dealmill.llm.corpus import (
    WORD_PATTERN,
    skew_aware_join,
    deduplicate_texts,
    select_id_and_text,
    read_corpus_table,
    stage,
    text_id,
    text_or_empty,
    pack_row,
)
from dealmill.sources.scratch import scratch_scope

RING_SIZE = 1 << 22
SHINGLES_PER_BATCH = 512
TEXT_BYTES_PER_BATCH = 4 << 20


@dataclass(frozen=True)
class CirculantMinHash:
    """Matches ``shingle_words``-word shingle sets with Jaccard similarity >= ``min_percent``.

    With the default bands, a pair at exactly 75% shares no bucket with probability 3e-8.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 64
    rows_per_band: int = 5
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as 64-bit hashes.

        A text with at least one word but fewer than ``shingle_words`` yields one short shingle.
        """
        codes, vocabulary, word_counts = arrays.split_words(pc.ascii_lower(texts))
        padding = self.shingle_words - 1
        offsets = arrays.sizes_to_offsets(word_counts + padding)
        padded = np.zeros(offsets[-1] + padding, np.uint64)
        positions = np.arange(len(codes)) + padding * arrays.owners(word_counts)
        padded[positions] = arrays.hash_strings(vocabulary)[codes]
        hashes = reduce(
            _combine_hashes,
            [padded[i : i + offsets[-1]] for i in range(self.shingle_words)],
        )
        shingle_counts = np.maximum(word_counts - padding, word_counts > 0)
        sorted_shingles = (
            np.sort(hashes[start : start + n])
            for start, n in zip(offsets, shingle_counts)
        )
        return [
            shingles[arrays.run_starts(shingles)].view(np.int64)
            for shingles in sorted_shingles
        ]

    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial permutation and a view of the second's shifts at each position."""
        rng = np.random.default_rng(self.seed)
        initial, circulant = (
            rng.permutation(np.arange(RING_SIZE, dtype=np.int32)) for _ in range(2)
        )
        width = self.bands * self.rows_per_band
        return initial, sliding_window_view(
            np.concatenate([circulant, circulant[: width - 1]]), width
        )

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH bucket hash per signature and band."""
        banded = signatures.astype(np.uint64).reshape(
            -1, self.bands, self.rows_per_band
        )
        band_ids = np.arange(self.bands, dtype=np.uint64)
        return reduce(_combine_hashes, np.moveaxis(banded, 2, 0), band_ids).view(
            np.int64
        )

    def is_enough(self, overlap: Column, size_sum: Column) -> Column:
        overlap = overlap.cast("bigint")
        return 100 * overlap >= self.min_percent * (size_sum - overlap)


def compute_signature(
    shingles: np.ndarray, permutation: np.ndarray, shifts: np.ndarray
) -> np.ndarray:
    positions = permutation[shingles % RING_SIZE]
    signature = np.full(shifts.shape[1], RING_SIZE, np.int32)
    for start in range(0, len(positions), SHINGLES_PER_BATCH):
        signature = np.minimum(
            signature, shifts[positions[start : start + SHINGLES_PER_BATCH]].min(0)
        )
    return signature


def find_near_duplicates(
    documents: DataFrame, minhash: CirculantMinHash = CirculantMinHash()
) -> DataFrame:
    """Assign each row to a group of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id) and ``kept``.

    Texts are ASCII-lowercased and compared in full. A null or wordless text has no shingles and
    matches nothing. Rows that share an id are still compared by text, and duplicate rows get the
    same result. ``component_id`` is null only if every id in the group is null. Other columns are
    ignored, and empty input returns no rows.
    """
    sketches, representatives = _find_group_representatives(documents, minhash)
    component_id = when(col("size") > 0, col("first.doc_id")).otherwise(col("doc_id"))
    return skew_aware_join(sketches, representatives, "text_id", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: CirculantMinHash = CirculantMinHash()
) -> DataFrame:
    """Keep exactly one row per group, the one with the smallest id, preserving all columns."""
    _, representatives = _find_group_representatives(documents, minhash)
    has_words = text_or_empty().rlike(WORD_PATTERN)
    deduplicated = (
        documents.filter(has_words)
        .select(pack_row(), "doc_id", text_id())
        .groupBy("text_id")
        .agg(min_by("row", _representative_sort_key()).alias("row"))
        .join(
            representatives.filter(col("first.text_id") == col("text_id")),
            "text_id",
            "left_semi",
        )
    )
    return deduplicated.select("row.*").union(documents.filter(~has_words))


def run_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of at least 75%."""
    return find_near_duplicates(read_corpus_table(spark, source))


def _find_group_representatives(
    documents: DataFrame, minhash: CirculantMinHash
) -> tuple[DataFrame, DataFrame]:
    """Return each row's sketch and each distinct text's group representative (``first``)."""
    texts = select_id_and_text(documents).select("*", text_id())
    schema = "doc_id bigint, text_id binary, size bigint, buckets array<bigint>"
    sketches = stage(
        texts.mapInArrow(partial(_compute_sketches, minhash), schema), "sketches"
    )
    with scratch_scope() as keep:
        return sketches, keep(
            stage(_group_texts(documents, sketches, minhash), "firsts")
        )


def _group_texts(
    documents: DataFrame, sketches: DataFrame, minhash: CirculantMinHash
) -> DataFrame:
    distinct_sketches = (
        sketches.filter(col("size") > 0)
        .groupBy("text_id")
        .agg(
            F.min(_representative_sort_key()).alias("first"),
            first("size").alias("size"),
            first("buckets").alias("buckets"),
        )
    )
    nodes = stage(
        distinct_sketches.withColumn("node", monotonically_increasing_id()), "texts"
    )

    members = find_shared_bucket_members(nodes, minhash.bands)
    candidate_ids = nodes.select("text_id", "node").join(
        members.select("node").distinct(), "node"
    )
    candidates = (
        deduplicate_texts(documents, text_id())
        .join(candidate_ids, "text_id")
        .drop("text_id")
    )
    sets = candidates.mapInArrow(
        partial(_compute_shingle_sets, minhash), "node bigint, shingles array<bigint>"
    )
    sets = stage(sets, "shingles")

    def can_meet_threshold(a: Column, b: Column) -> Column:
        return minhash.is_enough(least(a["reach"], b["reach"]), a["size"] + b["size"])

    verify = partial(_verify_candidate_pairs, minhash, sets)
    refine = partial(_prefix_buckets, minhash, sets)
    labels = find_linked_components(members, can_meet_threshold, verify, refine)
    representatives = with_component_minimum(nodes, labels, "first")
    return representatives.select(
        "text_id", coalesce("minimum", "first").alias("first")
    )


def _representative_sort_key() -> Column:
    return struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_id")


def _verify_candidate_pairs(
    minhash: CirculantMinHash, sets: DataFrame, pairs: DataFrame
) -> DataFrame:
    joined = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    overlap = size(array_intersect("set_a", "set_b"))
    pair_sizes = joined.select(
        "a", "b", overlap.alias("shared"), size("set_a") + size("set_b")
    )
    pair_sizes = pair_sizes.toDF("a", "b", "shared", "both_sizes")
    return pair_sizes.filter(minhash.is_enough(col("shared"), col("both_sizes")))


def _prefix_buckets(
    minhash: CirculantMinHash, sets: DataFrame, members: DataFrame
) -> DataFrame:
    """Refine LSH buckets that still span several components, using exact prefix filtering.

    See Xiao et al., "Efficient similarity joins for near duplicate detection", WWW 2008. With
    shingles sorted by ascending document frequency, the overlap of two sets is bounded by the
    suffix starting at their first shared shingle. Each document is therefore bucketed only by its
    rarest shingles. This prunes pairs that share only boilerplate or a common template. Shingles
    that occur in exactly the same documents share one bucket.
    """
    nodes = members.select("node", "size", "component").distinct()
    node_shingles = sets.join(nodes, "node").select(
        *nodes.columns, explode("shingles").alias("shingle")
    )
    cross_component_shingles = (
        node_shingles.groupBy("shingle")
        .agg(
            count("*").alias("holders"),
            bit_xor(xxhash64("node")).alias("bucket"),
            (F.min("component") != F.max("component")).alias("spans_groups"),
        )
        .filter("spans_groups")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "bucket")
    return (
        skew_aware_join(node_shingles, cross_component_shingles, "shingle")
        .groupBy(*nodes.columns, "bucket", "holders")
        .count()
        .select(
            *nodes.columns,
            "bucket",
            F.sum("count").over(frequency_window).alias("reach"),
        )
        .filter(minhash.is_enough(col("reach"), col("size") + col("reach")))
    )


def _compute_sketches(
    minhash: CirculantMinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    permutations = None
    for batch in arrays.split_text_batches(batches, TEXT_BYTES_PER_BATCH):
        permutations = permutations or minhash.permutations()
        sets = minhash.shingle_sets(batch["text"])
        buckets = minhash.buckets(
            np.array([compute_signature(shingles, *permutations) for shingles in sets])
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_id": batch["text_id"],
                "size": pa.array(map(len, sets), pa.int64()),
                "buckets": arrays.to_list_array(
                    buckets.ravel(), np.full(len(sets), minhash.bands)
                ),
            }
        )


def _compute_shingle_sets(
    minhash: CirculantMinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_text_batches(batches, TEXT_BYTES_PER_BATCH):
        shingles = pa.array(minhash.shingle_sets(batch["text"]), pa.list_(pa.int64()))
        yield pa.record_batch({"node": batch["node"], "shingles": shingles})


def _combine_hashes(so_far: np.ndarray, following: np.ndarray) -> np.ndarray:
    return arrays.splitmix64_mix(so_far) + following
