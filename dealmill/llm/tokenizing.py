"""Running a ``tokenizers`` vocabulary over batches of text inside a task."""

from __future__ import annotations

import os
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from dealmill.llm import arrays

REMEMBERED_WORDS = 1_000_000
WORDS_PER_CALL = 256

_WHITE_SPACE_PROBE = " One two\tthree,\n\n4 \r\x0b\x0cfive. "

# Visible Latin-1 text, whose size in bytes survives composing and lower-casing.
_PLAIN = re.compile("[ -~¡-ÿ]+")


class BatchTokenizer:
    """Gives the library's ids without added tokens, truncation or padding.

    A vocabulary that drops white space treats each word alike wherever it stands. Its words are
    encoded once and remembered, up to a fixed number. Any other vocabulary gets whole texts.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        whole = self._encode_texts([_WHITE_SPACE_PROBE]).flatten()
        self._by_word = whole.equals(
            self._encode_words(_WHITE_SPACE_PROBE.split()).flatten()
        )
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._by_word:
            return self._encode_texts(texts.to_pylist())
        if len(self._words) > REMEMBERED_WORDS:
            self._forget()
        codes, vocabulary, per_text = arrays.split_words(texts.cast(pa.string()))
        slots = np.array(pc.index_in(vocabulary, self._words).fill_null(-1))
        new = np.flatnonzero(slots < 0)
        slots[new] = len(self._words) + np.arange(len(new))
        new_words = vocabulary.take(new)
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_words(new_words.to_pylist())]
        )
        return arrays.concat_selected_lists(self._ids, slots[codes], per_text)

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = self._encode_words([])

    def _encode_texts(self, texts: list[str]) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        ids = [np.empty(0, np.uint32)]
        sizes = np.zeros(len(words), np.int64)
        for first in range(0, len(words), WORDS_PER_CALL):
            some = words[first : first + WORDS_PER_CALL]
            found, word_of_id = self._by_size(some) or self._by_offset(some)
            ids.append(found)
            sizes[first : first + len(some)] = np.bincount(
                word_of_id, minlength=len(some)
            )
        return arrays.to_list_array(np.concatenate(ids), sizes)

    def _by_size(self, words: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        """Tracking offsets is half the library's work. In plain text, sizes place the tokens."""
        text = " ".join(words)
        if not _PLAIN.fullmatch(text):
            return None
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        token_bounds = arrays.sizes_to_offsets(self._token_sizes[ids])
        spaces = np.flatnonzero(
            np.frombuffer(f"{text} ".encode(), np.uint8) == ord(" ")
        )
        word_ends = spaces - np.arange(len(words))
        if (
            token_bounds[-1] != word_ends[-1]
            or not np.isin(word_ends, token_bounds).all()
        ):
            return None
        return ids, np.searchsorted(word_ends, token_bounds[1:])

    def _by_offset(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32), np.array(encoding.word_ids, np.int64)

    @cached_property
    def _token_sizes(self) -> np.ndarray:
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ""
        tokens = self._tokenizer.get_vocab()
        sizes = np.zeros(max(tokens.values()) + 1, np.int64)
        sizes[list(tokens.values())] = [
            len(token.removesuffix(suffix)) for token in tokens
        ]
        return sizes
