"""NumPy and Arrow helpers for executor-side code."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


class EncodedWords(NamedTuple):
    """Dictionary-encoded words from a batch of texts, in their original order."""

    codes: np.ndarray
    vocabulary: pa.Array
    per_text: np.ndarray


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``max_bytes`` of ``text``, excluding its last row."""
    for batch in batches:
        byte_offsets = sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        for start, end in pairwise(
            [*run_starts(byte_offsets // max_bytes), len(batch)]
        ):
            yield batch.slice(start, end - start)
    release_memory()


def release_memory() -> None:
    """Release unused Arrow memory so that an idle Python worker doesn't stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), dtype=bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def owners(sizes: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the sizes of contiguous segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def places(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, given the sizes of contiguous segments."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def to_binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the raw bytes of each contiguous segment of ``values``."""
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(sizes) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the byte length of each."""
    binary = strings.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, binary.offset * 8)
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def concat_selected_lists(
    lists: pa.ListArray, indices: np.ndarray, lists_per_row: np.ndarray
) -> pa.ListArray:
    """Take the lists at ``indices`` and concatenate them in groups of size ``lists_per_row``."""
    selected = lists.take(indices)
    return pa.ListArray.from_arrays(
        selected.offsets.take(sizes_to_offsets(lists_per_row)), selected.values
    )


def factorize_pair(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct values of two equal-length arrays and each array as indices into them."""
    uniques, codes = np.unique(np.concatenate([left, right]), return_inverse=True)
    return uniques, *codes.astype(np.int32).reshape(2, -1)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    text_offsets = sizes_to_offsets(token_lists.value_lengths().to_numpy())
    encoded = tokens.filter(is_word).dictionary_encode()
    words_per_text = np.diff(sizes_to_offsets(is_word)[text_offsets])
    return EncodedWords(encoded.indices.to_numpy(), encoded.dictionary, words_per_text)


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))
