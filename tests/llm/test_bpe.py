from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dealmill.llm.bpe import ByteBpe, decode_ids, encode_texts, run_bpe_round_trip
from dealmill.llm.corpus import tokenizer_file
from tests.helpers import assert_same_rows, make_df, collect_tuples
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    read_table_rows,
    with_clashing_columns,
)

FRAGMENTS = [
    *"ab =-\n\t'é漢1 \x1c\x85👩",
    "'ll",
    "aaa",
    "the",
    "<|endoftext|>",
    "<|",
    "|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return ByteBpe.from_file(tokenizer_file("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))


def encode_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), max_size=5
    )
)
def test_encode_matches_reference_tokenizer(vocabulary, library, texts):
    ids = vocabulary.encode(texts)
    assert ids.to_pylist() == [encode_ids(library, text) for text in texts]
    assert vocabulary.decode(ids) == texts


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(ids=st.lists(st.integers(0, 300) | st.integers(50_200, 50_300), max_size=20))
def test_decode_matches_reference_tokenizer(vocabulary, library, ids):
    decoded = vocabulary.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded == [library.decode(ids, skip_special_tokens=False)]


def test_unicode_tokenization_matches_reference_tokenizer(vocabulary, library):
    code_points = [*range(0xD800), *range(0xE000, 0x34000)]
    texts = [f"{chr(cp)}'s  {chr(cp)}" for cp in code_points]
    expected = [
        enc.ids for enc in library.encode_batch_fast(texts, add_special_tokens=False)
    ]
    actual = vocabulary.encode(texts).to_pylist()
    assert [hex(cp) for cp, a, b in zip(code_points, actual, expected) if a != b] == []


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    encoded_df = encode_texts(
        with_clashing_columns(documents(spark, edge_case_rows())), vocabulary
    )
    expected = [
        (doc_id, encode_ids(library, text), text or "")
        for doc_id, text in edge_case_rows()
    ]
    assert_same_rows(
        decode_ids(with_clashing_columns(encoded_df), vocabulary), expected
    )


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    encoded_df = make_df(
        spark, "doc_id bigint, ids array<int>", [(1, None), (2, [None, -4, 64, 99999])]
    )
    assert collect_tuples(
        decode_ids(encoded_df, vocabulary).select("doc_id", "text")
    ) == [(1, ""), (2, "a")]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert decode_ids(
        encode_texts(documents(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.from_file(tokenizer_file("word_bpe_49k.json"))


def test_query_hashes_token_ids_and_text(spark, small_book, library):
    expected = []
    for row in read_table_rows(small_book):
        ids = encode_ids(library, row["text"])
        digests = [
            sha256(s.encode()).hexdigest()
            for s in (",".join(map(str, ids)), row["text"])
        ]
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(run_bpe_round_trip(spark, small_book), expected)
