"""Remove every long substring that occurs more than once in a corpus, using sharded suffix arrays.

A *window* is a substring of the minimum length. Its *anchor* (minimizer) is the smallest hash among
its shorter substrings, so equal windows have equal anchors, and adjacent windows usually do. A run
of windows with the same anchor is a *segment*.

Segments whose anchor is unique contain no duplicates, so their bytes are never shuffled. The rest
are shuffled by anchor and suffix-sorted in small blocks, where equal windows become adjacent. A
skewed anchor is salted across many blocks, whose distinct windows are then compared by 128-bit
digest. No window is skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    inline,
    isnotnull,
    isnull,
    length,
    pmod,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from dealmill.llm import arrays
from dealmill.llm.corpus import (
    skew_aware_join,
    deduplicate_texts,
    select_id_and_text,
    let,
    read_corpus_table,
    stage,
    text_id,
)
from dealmill.llm.suffix_array import build_lcp_array, build_suffix_array

SEGMENTS_PER_PARTITION = 512
WINDOWS_PER_SEGMENT = 512
WINDOWS_PER_BATCH = 1 << 15
BYTES_PER_BLOCK = 1 << 17
TEXT_BYTES_PER_BATCH = 4 << 20

_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_MATCH_SCHEMA = pa.schema(
    [("text_id", pa.binary()), *_SPAN_TYPE, ("digest", pa.binary())]
)


def remove_repeated_substrings(
    documents: DataFrame,
    min_bytes: int = 200,
    segments_per_part: int = SEGMENTS_PER_PARTITION,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs elsewhere.

    All occurrences are removed, even if they overlap or are in the same document. Matches never
    cross document boundaries. Returns per row ``doc_id``, ``n_bytes``, the maximal removed
    ``spans`` as byte offsets, and the ``kept`` UTF-8 bytes. A removal may split a character.

    A null text is treated as empty, and texts are not truncated. Every row is a separate document,
    so duplicate rows match each other. Null and duplicate ids pass through, other columns are
    ignored, and an empty input returns no rows.
    """
    if min_bytes < 20:
        raise ValueError("min_bytes must be at least 20")
    texts_df = select_id_and_text(documents).select("*", text_id())
    segments_df = _find_shared_segments(texts_df, min_bytes, segments_per_part)
    matches_df = (
        _with_segment_bytes(documents, segments_df)
        .repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(
            partial(_find_repeats, min_bytes),
            "text_id binary, start bigint, end bigint, digest binary",
        )
    )
    joined_df = texts_df.join(
        _collect_repeats_per_text(stage(matches_df, "findings")), "text_id", "left"
    )
    base_schema = (
        "doc_id bigint, n_bytes bigint, spans array<struct<start bigint, end bigint>>"
    )
    return joined_df.drop("text_id").mapInArrow(
        _remove_repeated_spans, f"{base_schema}, kept binary"
    )


def run_substring_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove all repeated 200-byte substrings, and return a summary for each document."""
    return remove_repeated_substrings(read_corpus_table(spark, source)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _find_shared_segments(
    texts_df: DataFrame, min_bytes: int, segments_per_part: int
) -> DataFrame:
    """Return each distinct text's ``segments`` with a repeated anchor, and their partition keys."""
    schema = "text_id binary, start int, size int, anchor bigint, sightings int"
    anchors_df = texts_df.drop("doc_id").mapInArrow(
        partial(_compute_anchors, min_bytes), schema
    )
    anchors_df = stage(anchors_df, "anchors")
    shared_anchors_df = (
        anchors_df.groupBy("anchor")
        .agg(F.sum("sightings").alias("sightings"))
        .filter(col("sightings") > 1)
        .select("anchor", ceil(col("sightings") / segments_per_part).alias("parts"))
    )
    segment = struct(
        "start",
        "size",
        col("count").alias("copies"),
        xxhash64("anchor", pmod(F.hash("text_id", "start"), "parts")).alias("part"),
        (col("parts") > 1).alias("is_split"),
    )
    segments_df = (
        skew_aware_join(anchors_df, shared_anchors_df, "anchor")
        .groupBy("text_id", "start", "size", "anchor", "parts")
        .count()
        .groupBy("text_id")
        .agg(collect_list(segment).alias("segments"))
    )
    return stage(segments_df, "segments")


def _with_segment_bytes(documents: DataFrame, segments_df: DataFrame) -> DataFrame:
    def attach_bytes(data):
        return transform(
            "segments",
            lambda s: s.withField("bytes", substring(data, s["start"] + 1, s["size"])),
        )

    texts_df = deduplicate_texts(documents, text_id()).join(segments_df, "text_id")
    return texts_df.select(
        "text_id", inline(let(col("text").cast("binary"), attach_bytes))
    )


def _collect_repeats_per_text(matches_df: DataFrame) -> DataFrame:
    """Collect spans per text. A match with a digest counts only if another block also emits it."""
    candidates_df = matches_df.filter(isnotnull("digest"))
    duplicate_digests_df = (
        candidates_df.groupBy("digest").count().filter(col("count") > 1)
    )
    repeats_df = matches_df.filter(isnull("digest")).unionByName(
        skew_aware_join(candidates_df, duplicate_digests_df, "digest", "left_semi")
    )
    sorted_spans = sort_array(collect_list(array("start", "end")))
    return stage(
        repeats_df.groupBy("text_id").agg(sorted_spans.alias("repeats")), "repeats"
    )


def _compute_anchors(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_text_batches(batches, TEXT_BYTES_PER_BATCH):
        segments = []
        for row, data in enumerate(batch["text"].cast(pa.large_binary()).to_pylist()):
            for offset in range(0, len(data) - min_bytes + 1, WINDOWS_PER_BATCH):
                chunk = data[offset : offset + WINDOWS_PER_BATCH + min_bytes - 1]
                start, *other_fields = _split_into_segments(chunk, min_bytes)
                segments.append(
                    (np.full(len(start), row), start + offset, *other_fields)
                )
        if segments:
            row, start, size, anchor, occurrences = map(np.concatenate, zip(*segments))
            yield pa.record_batch(
                {
                    "text_id": batch["text_id"].take(row),
                    "start": start.astype(np.int32),
                    "size": size.astype(np.int32),
                    "anchor": anchor.view(np.int64),
                    "sightings": occurrences.astype(np.int32),
                }
            )


def _split_into_segments(data: bytes, min_bytes: int) -> tuple[np.ndarray, ...]:
    """Return each segment's start, size, anchor and anchor occurrence count (capped at 2)."""
    anchor_bytes = 2 * min_bytes // 5
    hashes_per_window = min_bytes - anchor_bytes + 1
    byte_8grams = np.ndarray(len(data) - 7, np.uint64, data, strides=1).copy()
    hashes = _mix_hashes(
        _widen_windows(byte_8grams, 8, anchor_bytes, lambda a, b: _mix_hashes(a) + b)
    )
    anchors = _widen_windows(hashes, 1, hashes_per_window, np.minimum)

    start = arrays.run_starts(anchors)
    end = np.append(start[1:], len(anchors))
    if (end - start).max() > WINDOWS_PER_SEGMENT:
        n_splits = -((start - end) // WINDOWS_PER_SEGMENT)
        start = np.repeat(start, n_splits) + WINDOWS_PER_SEGMENT * arrays.places(
            n_splits
        )
        end = np.append(start[1:], len(anchors))

    anchor = anchors[start]
    window_hashes = sliding_window_view(hashes, hashes_per_window)
    first_pos = start + window_hashes[start].argmin(1)
    last_pos = end + hashes_per_window - 2 - window_hashes[end - 1, ::-1].argmin(1)
    return start, end - start + min_bytes - 1, anchor, 1 + (first_pos != last_pos)


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` positions by doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    return (values ^ (values >> 29)) * np.uint64(0x9E3779B97F4A7C15)


def _find_repeats(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _rebatch_by_partition(batches):
        encoded = block["bytes"].dictionary_encode()
        codes = encoded.indices.to_numpy()
        starts = block["start"].to_numpy()
        data, sizes = arrays.flatten_bytes(encoded.dictionary)
        segment_ids = arrays.owners(sizes)
        offsets = arrays.places(sizes)
        is_window_start = offsets + min_bytes <= sizes[segment_ids]

        order = build_suffix_array(data, min_bytes)
        windows = order[is_window_start[order]]
        equals_next = build_lcp_array(data, windows, min_bytes) == min_bytes
        is_repeated = (
            is_window_start
            & (np.bincount(codes, block["copies"].to_numpy()) > 1)[segment_ids]
        )
        is_repeated[windows[:-1][equals_next]] = is_repeated[
            windows[1:][equals_next]
        ] = True

        run_starts, run_ends = (
            np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
        )
        run_counts = np.bincount(segment_ids[run_starts], minlength=len(sizes))
        rows = arrays.owners(run_counts[codes])
        run_ids = arrays.sizes_to_offsets(run_counts)[codes[rows]] + arrays.places(
            run_counts[codes]
        )
        start = starts[rows] + offsets[run_starts[run_ids]]
        size = run_ends[run_ids] - run_starts[run_ids] + min_bytes - 1
        yield _build_match_batch(block, rows, start, size, [None] * len(rows))

        representative_rows = np.empty(len(sizes), np.int64)
        representative_rows[codes] = np.arange(len(codes))
        is_split = block["is_split"].to_numpy(zero_copy_only=False)[representative_rows]
        candidates = windows[
            np.append(~equals_next, True) & is_split[segment_ids[windows]]
        ]
        digests = [
            xxhash.xxh3_128_digest(data[pos : pos + min_bytes])
            for pos in candidates.tolist()
        ]
        rows = representative_rows[segment_ids[candidates]]
        yield _build_match_batch(
            block, rows, starts[rows] + offsets[candidates], min_bytes, digests
        )


def _build_match_batch(
    block: pa.RecordBatch,
    rows: np.ndarray,
    start: np.ndarray,
    size: np.ndarray | int,
    digests: list,
) -> pa.RecordBatch:
    return pa.record_batch(
        [block["text_id"].take(rows), start, start + size, digests], _MATCH_SCHEMA
    )


def _rebatch_by_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``part`` into blocks, keeping rows with the same key together."""
    remainder = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*remainder, batch])
        part_starts = arrays.run_starts(rows["part"].to_numpy())
        byte_offsets = arrays.sizes_to_offsets(rows["size"].to_numpy())[part_starts]
        block_starts = part_starts[arrays.run_starts(byte_offsets // BYTES_PER_BLOCK)]
        yield from (
            rows.slice(start, end - start) for start, end in pairwise(block_starts)
        )
        remainder = [rows.slice(block_starts[-1])]
    yield from remainder


def _remove_repeated_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_text_batches(batches, TEXT_BYTES_PER_BATCH):
        spans = [
            _merge_overlapping_spans(repeats or [])
            for repeats in batch["repeats"].to_pylist()
        ]
        deduplicated = map(
            _remove_spans, batch["text"].cast(pa.large_binary()).to_pylist(), spans
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "spans": pa.array(spans, pa.list_(_SPAN_TYPE)),
                "kept": pa.array(deduplicated, pa.binary()),
            }
        )


def _merge_overlapping_spans(sorted_spans: list[list[int]]) -> list[tuple[int, int]]:
    spans = []
    for start, end in sorted_spans:
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(spans[-1][1], end)
        else:
            spans.append((start, end))
    return spans


def _remove_spans(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    padded_spans = [(0, 0), *spans, (len(data), len(data))]
    return b"".join(data[left[1] : right[0]] for left, right in pairwise(padded_spans))
