"""Vectorised byte-level BPE encoding and decoding.

Each task concatenates the bytes of its distinct words into one flat array. In each round, every
word merges its lowest-ranked pair, and only pairs adjacent to a merge are looked up again, by
binary search over the sorted pair keys. Fully merged words are removed from the array. No shuffle
is required.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, sha2, size
from tokenizers import Regex, pre_tokenizers

from dealmill.llm import arrays
from dealmill.llm.corpus import select_id_and_text, read_corpus_table, tokenizer_file

# Byte-level pre-tokenizer pattern that splits text into words before merging.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Characters added to Unicode so recently that regex engines disagree on whether they are letters.
UNASSIGNED_CHAR_PATTERN = r"[^\p{L}\p{M}\p{N}\p{P}\p{S}\p{Z}\p{Cc}\p{Cf}\p{Co}]"

TEXT_BYTES_PER_BATCH = 4 << 20
DECODE_BATCH_SIZE = 256
_NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class ByteBpe:
    """An array-backed BPE tokenizer. A pair's key is ``left_id * len(token_bytes) + right_id``."""

    token_bytes: pa.LargeBinaryArray
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    special_ids: dict[str, int]

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        """Load a plain byte-level BPE in the JSON format of the ``tokenizers`` library."""
        config = json.loads(Path(path).read_text("utf-8"))
        _require_plain_byte_bpe(config)
        vocab = config["model"]["vocab"]
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        alphabet = _byte_alphabet()
        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            token_id: token.encode() for token, token_id in special_ids.items()
        }
        for token, token_id in vocab.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = token.translate(char_to_byte).encode("latin-1")
        vocab_size = max(id_to_bytes) + 1

        keys = np.array(
            [vocab[left] * vocab_size + vocab[right] for left, right in merges],
            np.int64,
        )
        ranks = np.argsort(keys).astype(np.int32)
        return cls(
            token_bytes=pa.array(
                [id_to_bytes.get(i, b"") for i in range(vocab_size)], pa.large_binary()
            ),
            byte_ids=np.array([vocab[char] for char in alphabet], np.int32),
            pair_keys=np.append(keys[ranks], vocab_size * vocab_size),
            pair_ranks=np.append(ranks, np.int32(_NO_MERGE)),
            merged_ids=np.array(
                [vocab[left + right] for left, right in merges], np.int32
            ),
            special_ids=special_ids,
        )

    def encode(self, texts: list[str]) -> pa.ListArray:
        word_lists = self._split(texts)
        words = word_lists.flatten().dictionary_encode()
        merged = self._merge(*self._symbols(words.dictionary))
        words_per_text = word_lists.value_lengths().to_numpy()
        return arrays.concat_selected_lists(
            merged, words.indices.to_numpy(), words_per_text
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_unknown = (flat_ids < 0) | (flat_ids >= len(self.token_bytes))
        tokens = self.token_bytes.take(pa.array(flat_ids, mask=is_unknown)).fill_null(
            b""
        )
        data, sizes = arrays.flatten_bytes(tokens)
        ends = arrays.sizes_to_offsets(sizes)[
            np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
        ]
        return [
            text.tobytes().decode("utf-8", "replace")
            for text in np.split(data, ends)[:-1]
        ]

    def _split(self, texts: list[str]) -> pa.ListArray:
        """Pre-tokenize each text into words, treating each special token as a separate word.

        The rare texts matching ``UNASSIGNED_CHAR_PATTERN`` fall back to the slower regex engine
        in ``tokenizers``.
        """
        word_regex = regex.compile(WORD_PATTERN)
        fallback_splitter = pre_tokenizers.Split(Regex(WORD_PATTERN), "isolated")
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        special_regex = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

        def pre_tokenize(text: str, has_unassigned_char: bool) -> list[str]:
            words = []
            for part in special_regex.split(text):
                if part in self.special_ids:
                    words.append(part)
                elif has_unassigned_char:
                    words += [
                        word for word, _ in fallback_splitter.pre_tokenize_str(part)
                    ]
                else:
                    words += word_regex.findall(part)
            return words

        needs_fallback = pc.match_substring_regex(
            pa.array(texts, pa.string()), UNASSIGNED_CHAR_PATTERN
        )
        return pa.array(
            map(pre_tokenize, texts, needs_fallback.to_pylist()), pa.list_(pa.string())
        )

    def _symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated, unmerged token IDs of all words and each token's word index."""
        data, sizes = arrays.flatten_bytes(words)
        symbols = self.byte_ids[data]
        offsets = arrays.sizes_to_offsets(sizes)
        keep_mask = np.ones(len(symbols), dtype=bool)
        is_special = pc.is_in(words, pa.array(list(self.special_ids), pa.string()))
        for word_id in pc.indices_nonzero(is_special).to_pylist():
            symbols[offsets[word_id]] = self.special_ids[words[word_id].as_py()]
            keep_mask[offsets[word_id] + 1 : offsets[word_id + 1]] = False
        return symbols[keep_mask], arrays.owners(sizes).astype(np.int32)[keep_mask]

    def _merge(self, symbols: np.ndarray, word_ids: np.ndarray) -> pa.ListArray:
        """Apply BPE merges until no mergeable pairs remain and return each word's token IDs."""
        ranks = self._ranks(symbols, word_ids, np.arange(len(symbols)))
        final_symbols = [symbols[:0]]
        final_word_ids = [word_ids[:0]]
        while len(symbols):
            starts = arrays.run_starts(word_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts),
                np.diff(starts, append=len(word_ids)),
            )
            keep_mask = min_ranks != _NO_MERGE
            final_symbols.append(symbols[~keep_mask])
            final_word_ids.append(word_ids[~keep_mask])

            left = _drop_overlapping_merges(
                np.flatnonzero(keep_mask & (ranks == min_ranks))
            )
            symbols[left] = self.merged_ids[ranks[left]]
            keep_mask[left + 1] = False
            changed = np.zeros(len(symbols), dtype=bool)
            changed[left] = True

            symbols, word_ids, ranks, changed = (
                a[keep_mask] for a in (symbols, word_ids, ranks, changed)
            )
            stale_indices = np.flatnonzero(changed | np.roll(changed, -1))
            ranks[stale_indices] = self._ranks(symbols, word_ids, stale_indices)
        word_ids = np.concatenate(final_word_ids)
        ordered_symbols = np.concatenate(final_symbols)[
            np.argsort(word_ids, kind="stable")
        ]
        return arrays.to_list_array(ordered_symbols, np.bincount(word_ids))

    def _ranks(
        self, symbols: np.ndarray, word_ids: np.ndarray, left: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of the pair starting at each index in ``left``."""
        right = np.minimum(left + 1, len(symbols) - 1)
        keys = symbols[left].astype(np.int64) * len(self.token_bytes) + symbols[right]
        key_indices = np.searchsorted(self.pair_keys, keys)
        can_merge = (
            (self.pair_keys[key_indices] == keys)
            & (word_ids[left] == word_ids[right])
            & (left != right)
        )
        return np.where(can_merge, self.pair_ranks[key_indices], _NO_MERGE)


def encode_texts(documents: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, matching the ``tokenizers`` library.

    Special tokens in the text map to their IDs, and no extra tokens are added. Null or empty text
    yields an empty array. Rows are encoded independently, so null and duplicate ``doc_id`` values
    pass through, and empty input gives empty output. Texts are never truncated. Other columns are
    ignored.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_text_batches(batches, TEXT_BYTES_PER_BATCH):
            ids = tokenizer.encode(batch["text"].to_pylist())
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    return select_id_and_text(documents).mapInArrow(
        encode_batches, "doc_id bigint, ids array<int>"
    )


def decode_ids(encoded: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text``, including special tokens.

    Null and unknown token IDs are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), DECODE_BATCH_SIZE):
                chunk = batch.slice(start, DECODE_BATCH_SIZE)
                texts = pa.array(tokenizer.decode(chunk["ids"]), pa.string())
                yield chunk.append_column("text", texts)

    df = encoded.select(col("doc_id").cast("bigint"), col("ids").cast("array<int>"))
    return df.mapInArrow(decode_batches, "doc_id bigint, ids array<int>, text string")


def run_bpe_round_trip(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both outputs."""
    tokenizer = ByteBpe.from_file(tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    encoded = encode_texts(read_corpus_table(spark, source), tokenizer)
    return decode_ids(encoded, tokenizer).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def _drop_overlapping_merges(left: np.ndarray) -> np.ndarray:
    """Keep alternate pairs, starting from the leftmost, in overlapping runs such as ``aaaaa``."""
    run_start = np.maximum.accumulate(np.where(np.diff(left, prepend=-2) > 1, left, 0))
    return left[(left - run_start) % 2 == 0]


def _byte_alphabet() -> list[str]:
    """Build the byte-to-Unicode mapping.

    Printable non-space bytes map to themselves, and the rest to successive code points from U+0100.
    """
    substitutes = map(chr, range(256, 512))
    latin1_chars = map(chr, range(256))
    return [
        c if c.isprintable() and c != " " else next(substitutes) for c in latin1_chars
    ]


def _require_plain_byte_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "only a byte-level BPE without normaliser, prefixes or suffixes is read"
        )
