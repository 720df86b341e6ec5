import random
import re
from collections import Counter
from hashlib import sha256
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dealmill.llm.substring_dedup import remove_repeated_substrings, run_substring_dedup
from dealmill.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)


def brute_force(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                mask[i : i + length] = b"\x01" * length
        spans = [match.span() for match in re.finditer(b"\x01+", mask)]
        yield doc_id, len(text), spans, bytes(
            b for b, removed in zip(text, mask) if not removed
        )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(b"\x00ab\xff"), min_size=1, max_size=60).map(bytes))
def test_suffix_and_lcp_arrays_match_brute_force(text):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth=len(text))
    assert suffix_array.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    expected_lcp = [
        len(commonprefix([text[a:], text[b:]])) for a, b in pairwise(suffix_array)
    ]
    assert build_lcp_array(data, suffix_array, len(text)).tolist() == expected_lcp

    prefixes = [text[i : i + 3] for i in build_suffix_array(data, depth=3)]
    assert prefixes == sorted(text[i : i + 3] for i in range(len(text)))


@pytest.mark.parametrize("segments_per_part", [2, 512])
def test_injected_duplicates_and_edge_cases_match_brute_force(
    strained, segments_per_part
):
    letters = "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=1000))
    at_threshold = letters[:200]
    below_threshold = letters[200:399]
    split_text = letters[400:700]
    passage = generate_text(1, 70)
    long_text = generate_text(2, 20_000)
    texts = [f"{n}{part}{n}" for n in "12" for part in (at_threshold, below_threshold)]
    texts += [
        split_text,
        split_text[:150],
        split_text[150:],
        "q" * 200,
        "z" * 201,
        "é漢" * 700,
        "Ha " * 90,
    ]
    texts += [
        f"{generate_text(n, 20)} {passage} {generate_text(-n - 1000, 20)}"
        for n in range(10, 70)
    ]
    texts += [long_text + long_text[31_000:34_000], f"{letters[750:]}|{letters[750:]}"]
    rows = [*enumerate(texts), *edge_case_rows()]
    df = with_clashing_columns(documents(strained, rows))
    result_df = remove_repeated_substrings(df, segments_per_part=segments_per_part)
    assert_same_rows(result_df, list(brute_force(rows, 200)))


def test_two_letter_corpus_matches_brute_force(spark):
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices("ab", [4, 1], k=rng.randint(0, 300))))
        for n in range(100)
    ]
    result_df = remove_repeated_substrings(
        documents(spark, rows), min_bytes=24, segments_per_part=20
    )
    assert_same_rows(result_df, list(brute_force(rows, 24)))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, generate_text(2, 100))]])
def test_input_without_duplicates_is_unchanged(spark, rows):
    result_df = remove_repeated_substrings(documents(spark, rows))
    assert sorted(collect_tuples(result_df)) == list(brute_force(rows, 200))


def test_query_matches_brute_force(spark, small_book):
    rows = [(row["doc_id"], row["text"]) for row in read_table_rows(small_book)]
    expected = [
        (doc_id, size, size - len(deduped), len(spans), sha256(deduped).hexdigest())
        for doc_id, size, spans, deduped in brute_force(rows, 200)
    ]
    assert_same_rows(run_substring_dedup(spark, small_book), expected)
