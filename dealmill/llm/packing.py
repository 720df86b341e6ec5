"""Pack documents into training sequences with the sum-of-squares bin packing algorithm.

See Csirik et al., "On the sum-of-squares algorithm for bin packing", JACM 2006. Let ``N(g)`` be the
number of open sequences with a gap of ``g`` free tokens. Each piece is placed to minimize the sum
of ``N(g)**2``. This keeps many gap sizes available, so later pieces tend to fill one exactly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from dealmill.llm import arrays
from dealmill.llm.corpus import (
    select_id_and_text,
    read_corpus_table,
    stage,
    tokenizer_file,
)
from dealmill.llm.tokenizing import BatchTokenizer

SEQUENCE_LENGTH = 2048
PIECES_PER_SHARD = 50_000
TEXT_BYTES_PER_BATCH = 4 << 20


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split the result only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``tokens``, the token ids
    as little-endian unsigned 32-bit integers. A null or empty text yields only the EOS token. Rows
    are independent, so null and duplicate ids pass through. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for batch in arrays.split_text_batches(batches, TEXT_BYTES_PER_BATCH):
            tokenizer = tokenizer or BatchTokenizer(tokenizer_json)
            yield _build_piece_batch(
                batch["doc_id"], tokenizer.encode(batch["text"]), capacity, eos_id
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, tokens binary"
    return select_id_and_text(documents).mapInArrow(tokenize_batches, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and a contiguous ``offset`` based on its ``length``.

    Pieces are hash-partitioned into shards of about ``pieces_per_shard``, and each shard is packed
    independently using only the lengths. Every row is placed once, including duplicates, and equal
    lengths are placed in input order. Existing ``sequence_id`` and ``offset`` columns are replaced;
    others pass through. Both are null if the length is null or not between 1 and ``capacity``.
    """
    indexed = pieces.drop("sequence_id", "offset").select(
        monotonically_increasing_id().alias("number"),
        col("length").cast("bigint"),
        struct("*").alias("piece"),
    )
    indexed = stage(indexed, "pieces")
    num_shards = indexed.count() // pieces_per_shard + 1

    def pack_shard(shard_key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "descending"), ("number", "ascending")])
        local_ids, offsets = pack_by_sum_of_squares(rows["length"].to_numpy(), capacity)
        sequence_ids = local_ids * num_shards + shard_key[0].as_py()
        return pa.table(
            {"number": rows["number"], "sequence_id": sequence_ids, "offset": offsets}
        )

    assignments = (
        indexed.filter(col("length").between(1, capacity))
        .select(
            "number", "length", pmod(xxhash64("number"), lit(num_shards)).alias("shard")
        )
        .groupBy("shard")
        .applyInArrow(pack_shard, "number bigint, sequence_id bigint, offset bigint")
    )
    return indexed.join(assignments, "number", "left").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``tokens``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "tokens")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.tokens", lit(b""), lambda acc, x: concat(acc, x)).alias(
            "tokens"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def pack_by_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order and return each one's zero-based sequence id and offset.

    Ties are broken by the smallest gap. Once the minimum number of sequences for the total length
    is open, a new sequence is opened only for a piece that fits no existing gap.
    """
    min_sequences = -(-int(lengths.sum()) // capacity)
    gap_counts = np.zeros(capacity, np.int64)
    sequences_by_gap = defaultdict(list)
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    num_sequences = 0
    for i, length in enumerate(lengths.tolist()):
        gap = _find_best_gap(gap_counts, length, may_open=num_sequences < min_sequences)
        if gap == capacity:
            sequence_ids[i], num_sequences = num_sequences, num_sequences + 1
        else:
            sequence_ids[i] = sequences_by_gap[gap].pop()
            gap_counts[gap] -= 1
        offsets[i] = capacity - gap
        if gap > length:
            sequences_by_gap[gap - length].append(sequence_ids[i])
            gap_counts[gap - length] += 1
    return sequence_ids, offsets


def build_packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's placement, with an ``ids_crc32`` checksum instead of its tokens."""
    pieces = tokenize_into_pieces(
        documents, tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("tokens")).drop("tokens"))


def run_sequence_packing(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the packing manifest."""
    return build_packing_manifest(read_corpus_table(spark, source), tokenizer_dir)


def _find_best_gap(gap_counts: np.ndarray, length: int, may_open: bool) -> int:
    """Return the gap that minimizes the sum of squares, or the capacity to open a new sequence."""
    capacity = len(gap_counts)
    residuals = np.flatnonzero(gap_counts[length:] > 0)
    if not len(residuals):
        return capacity
    added_cost = np.where(residuals > 0, 2 * gap_counts[residuals] + 1, 0)
    cost_delta = added_cost - (2 * gap_counts[residuals + length] - 1)
    best_idx = cost_delta.argmin()
    if may_open and 2 * gap_counts[capacity - length] + 1 < cost_delta[best_idx]:
        return capacity
    return int(residuals[best_idx]) + length


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: pa.ListArray, capacity: int, eos_id: int
) -> pa.RecordBatch:
    token_counts = token_ids.value_lengths().to_numpy().astype(np.int64)
    tokens = np.insert(
        token_ids.flatten().to_numpy(), np.cumsum(token_counts), eos_id
    ).astype("<u4")
    piece_counts = token_counts // capacity + 1
    doc_idx = arrays.owners(piece_counts)
    piece_idx = arrays.places(piece_counts)
    lengths = np.minimum(token_counts[doc_idx] + 1 - piece_idx * capacity, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": lengths,
            "tokens": arrays.to_binary_array(tokens, lengths),
        }
    )
