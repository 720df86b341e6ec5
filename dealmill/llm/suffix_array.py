"""Two-stage suffix array construction for a block of bytes.

See Itoh and Tanaka, "An efficient method for in memory construction of suffix arrays", 1999, and Ko
and Aluru, "Space efficient linear time construction of suffix arrays", 2003. Only S-type suffixes
(those smaller than their successors) are sorted by comparison. They fill the tail of their first
byte's bucket. A single induced sorting pass over the buckets then places the L-type suffixes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from dealmill.llm import arrays


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix offsets of a non-empty block, sorted by their first ``depth`` bytes."""
    is_s_type = _classify_s_type_suffixes(data)
    counts = np.bincount(2 * data.astype(np.int16) + is_s_type, minlength=512)
    order = np.empty(len(data), np.int64)
    is_bucket_tail = np.repeat(np.tile([False, True], 256), counts)
    order[is_bucket_tail] = _sort_by_prefix(
        data, np.flatnonzero(is_s_type)[::-1], depth
    )

    bucket_starts = arrays.sizes_to_offsets(counts)[::2]
    next_free = bucket_starts[:-1].copy()
    follows_l_type = np.concatenate([[False], ~is_s_type])

    def induce_predecessors(suffixes: np.ndarray) -> None:
        predecessors = suffixes[follows_l_type[suffixes]] - 1
        predecessors = predecessors[np.argsort(data[predecessors], kind="stable")]
        first_bytes = data[predecessors]
        byte_counts = np.bincount(first_bytes, minlength=256)
        next_free[:] += byte_counts
        order[
            (next_free - np.cumsum(byte_counts))[first_bytes]
            + np.arange(len(predecessors))
        ] = predecessors

    induce_predecessors(np.array([len(data)]))
    for bucket in np.flatnonzero(np.diff(bucket_starts)):
        cursor = bucket_starts[bucket]
        while cursor < next_free[bucket]:
            pending = order[cursor : next_free[bucket]]
            cursor = next_free[bucket]
            induce_predecessors(pending)
        induce_predecessors(order[cursor : bucket_starts[bucket + 1]])
    return order


def build_lcp_array(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Return longest common prefix lengths of adjacent suffixes in ``order``, up to ``depth``."""
    prefixes = _extract_prefixes(data, order, depth)
    mismatches = prefixes[1:] != prefixes[:-1]
    first_mismatch = mismatches.argmax(1)
    lcp = np.where(
        mismatches[np.arange(len(first_mismatch)), first_mismatch],
        first_mismatch,
        depth,
    )
    return np.minimum(lcp, len(data) - np.maximum(order[1:], order[:-1]))


def _classify_s_type_suffixes(data: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes. All suffixes in a run of equal bytes share the type of the last one."""
    starts = arrays.run_starts(data)
    run_bytes = data[starts]
    is_s_type = np.append(run_bytes[:-1] < run_bytes[1:], False)
    return np.repeat(is_s_type, np.diff(starts, append=len(data)))


def _sort_by_prefix(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    buffers = [None, pa.py_buffer(_extract_prefixes(data, suffixes, depth).ravel())]
    keys = pa.Array.from_buffers(pa.binary(depth), len(suffixes), buffers)
    return suffixes[pc.sort_indices(keys).to_numpy()]


def _extract_prefixes(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(np.append(data, np.zeros(depth, np.uint8)), depth)[
        suffixes
    ]
