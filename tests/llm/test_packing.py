import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from dealmill.llm import tokenizing
from dealmill.llm.corpus import tokenizer_file
from dealmill.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
    build_packing_manifest,
    run_sequence_packing,
    pack_by_sum_of_squares,
)
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)

WORD_BPE = "word_bpe_49k.json"


def expected_pieces(rows, capacity, vocabulary=WORD_BPE):
    tokenizer = Tokenizer.from_file(tokenizer_file(vocabulary))
    for doc_id, text in rows:
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            tokens = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(tokens), tokens.tobytes()


def collect_validated_sequences(packed_rows, capacity):
    """Group rows by sequence in offset order, asserting they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sum(
            previous.length for previous in sequences[row.sequence_id]
        )
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    return sequences


def test_each_assignment_minimizes_sum_of_squares():
    capacity = 20
    lengths = np.random.default_rng(0).integers(1, 21, 400)
    min_sequences = -(-lengths.sum() // capacity)
    gaps = []

    def compute_cost(candidate, length):
        new_gaps = gaps + [capacity] * bool(candidate == len(gaps))
        new_gaps[candidate] -= length
        return sum(count**2 for gap, count in Counter(new_gaps).items() if gap)

    for length, sequence, offset in zip(
        lengths, *pack_by_sum_of_squares(lengths, capacity)
    ):
        candidates = [i for i, gap in enumerate(gaps) if gap >= length]
        candidates += [len(gaps)] * bool(len(gaps) < min_sequences or not candidates)
        assert sequence in candidates
        assert compute_cost(sequence, length) == min(
            compute_cost(c, length) for c in candidates
        )
        gaps += [capacity] * bool(sequence == len(gaps))
        assert offset == capacity - gaps[sequence]
        gaps[sequence] -= length


@pytest.mark.parametrize("vocabulary", [WORD_BPE, "byte_bpe_50k.json"])
def test_edge_case_rows_are_split_packed_and_assembled(either, vocabulary):
    rows = [
        *edge_case_rows(),
        (1, "a " * 255),
        (2, "a " * 256),
        (3, "x<|endoftext|> <|ENDOFTEXT|>"),
    ]
    df = with_clashing_columns(documents(either, rows))
    pieces_df = tokenize_into_pieces(df, tokenizer_file(vocabulary), capacity=256)
    packed_df = pack_pieces(
        with_clashing_columns(pieces_df), capacity=256, pieces_per_shard=50
    )

    assert_same_rows(
        packed_df.select(*pieces_df.columns),
        list(expected_pieces(rows, 256, vocabulary)),
    )
    expected = [
        (
            sequence_id,
            b"".join(row.tokens for row in pieces),
            [row.offset for row in pieces],
        )
        for sequence_id, pieces in collect_validated_sequences(
            packed_df.collect(), 256
        ).items()
    ]
    assert_same_rows(assemble_sequences(packed_df).drop("doc_ids"), expected)


def test_pieces_with_invalid_length_are_unassigned(spark):
    packed_df = pack_pieces(
        make_df(spark, "length int", [(None,), (0,), (8,), (9,)]), capacity=8
    )
    assert_same_rows(
        packed_df, [(None, None, None), (0, None, None), (8, 0, 0), (9, None, None)]
    )


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 150)
    reference = Tokenizer.from_file(tokenizer_file(WORD_BPE))
    tokenizer = tokenizing.BatchTokenizer(reference.to_str())
    for text in [generate_text(seed % 3, 100) for seed in range(6)]:
        assert tokenizer.encode(pa.array([text])).to_pylist() == [
            reference.encode(text).ids
        ]


def test_empty_input_returns_no_pieces(spark):
    assert build_packing_manifest(documents(spark, [])).isEmpty()


def test_query_sequence_count_is_near_optimal(spark, medium_book):
    packed_rows = run_sequence_packing(spark, medium_book).collect()
    rows = [(row["doc_id"], row["text"]) for row in read_table_rows(medium_book)]
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces(rows, 2048)
    ]
    assert_same_rows([row[:5] for row in packed_rows], expected)
    assert (
        len(collect_validated_sequences(packed_rows, 2048))
        <= 1.01 * sum(row.length for row in packed_rows) / 2048
    )
