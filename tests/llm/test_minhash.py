import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from dealmill.llm import buckets
from dealmill.llm.components import find_connected_components
from dealmill.llm.minhash import (
    RING_SIZE,
    CirculantMinHash,
    drop_near_duplicates,
    find_near_duplicates,
    run_near_duplicates,
    compute_signature,
)
from tests.helpers import assert_same_rows, make_df, collect_tuples
from tests.llm.corpora import (
    brute_force_components,
    documents,
    replace_words,
    lower_ascii,
    edge_case_rows,
    generate_text,
    read_table_rows,
    with_clashing_columns,
    split_words,
)


def shingles(text):
    words = split_words(lower_ascii(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force(rows):
    shingle_sets = [shingles(text) for _, text in rows]

    def is_near_duplicate(a, b):
        shared = len(shingle_sets[a] & shingle_sets[b])
        return shared and 100 * shared >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - shared
        )

    groups = brute_force_components(len(rows), is_near_duplicate)
    for (doc_id, _), shingle_set, group in zip(rows, shingle_sets, groups):
        ids = [
            i for (i, _), other in zip(rows, groups) if other == group and i is not None
        ]
        yield doc_id, len(shingle_set), min(ids, default=None), doc_id == min(
            ids, default=None
        )


def test_signature_values_are_minima_of_shifted_permutation():
    minhash = CirculantMinHash()
    initial_permutation, shifts = minhash.permutations()
    texts = [
        generate_text(1, 1500),
        replace_words(generate_text(1, 1500), *range(0, 1500, 20)),
    ]
    shingle_sets = minhash.shingle_sets(pa.array(texts))
    sig_a, sig_b = (
        compute_signature(hashes, initial_permutation, shifts)
        for hashes in shingle_sets
    )

    ring = shifts[:, 0]
    positions = initial_permutation[shingle_sets[0] % RING_SIZE]
    assert sig_a.tolist() == [
        ring[(positions + k) % RING_SIZE].min() for k in range(len(sig_a))
    ]
    a, b = map(shingles, texts)
    assert np.mean(sig_a == sig_b) == pytest.approx(len(a & b) / len(a | b), abs=0.08)


def test_chain_and_star_components_are_labelled_with_min_node(spark):
    chain = random.Random(0).sample(range(100, 1000), 40)
    edges = [
        *zip(chain, chain[1:]),
        *[(50, leaf) for leaf in range(30)],
        (3, 50),
        (70, 70),
    ]
    expected = [(node, min(chain)) for node in chain] + [
        (node, 0) for node in [*range(30), 50]
    ]
    assert_same_rows(
        find_connected_components(make_df(spark, "a bigint, b bigint", edges)), expected
    )


def test_finds_shared_buckets_across_blocks_and_shards(spark, monkeypatch):
    monkeypatch.setattr(buckets, "ENTRIES_PER_SHARD", 100)
    rng = random.Random(0)
    rows = [(n, 1, [rng.randrange(-900, 0), n % 3 and n]) for n in range(300)]
    bucket_sizes = Counter(bucket for _, _, keys in rows for bucket in keys)
    expected = [
        (bucket, n)
        for n, _, keys in rows
        for bucket in keys
        if bucket_sizes[bucket] > 1
    ]
    nodes_df = make_df(
        spark, "node bigint, size bigint, buckets array<bigint>", rows + rows[:99]
    )
    members_df = buckets.find_shared_bucket_members(nodes_df.repartition(7), 2)
    assert_same_rows(members_df.select("bucket", "node"), expected)


def test_finds_edges_that_bypass_bucket_leader(spark, monkeypatch):
    monkeypatch.setattr(buckets, "MEMBERS_PER_SLICE", 4)
    schema = "node bigint, size bigint, buckets array<bigint>"
    nodes_df = make_df(spark, schema, [(n, 1, [7, -n]) for n in range(30)])
    members_df = buckets.find_shared_bucket_members(nodes_df, 2)
    components_df = buckets.find_linked_components(
        members_df,
        lambda a, b: lit(True),
        lambda pairs_df: pairs_df.filter("a % 3 = b % 3"),
    )
    assert_same_rows(components_df, [(node, node % 3) for node in range(30)])


def test_duplicate_cluster_needs_one_comparison_per_duplicate(spark):
    schema = "node bigint, size bigint, buckets array<bigint>"
    nodes_df = make_df(spark, schema, [(n, 1, [1, 2]) for n in range(2000)])
    members_df = buckets.find_shared_bucket_members(nodes_df, 2)
    pair_counts = []

    def verify_pairs(pairs_df):
        pair_counts.append(pairs_df.count())
        return pairs_df

    assert (
        buckets.find_linked_components(
            members_df, lambda a, b: lit(True), verify_pairs
        ).count()
        == 2000
    )
    assert pair_counts == [1999]


def test_near_threshold_clusters_and_edge_cases_match_brute_force(strained):
    rng = random.Random(0)
    base = generate_text(1, 150)
    passage = generate_text(2, 90)
    texts = [
        replace_words(base, *rng.sample(range(150), rng.randint(2, 5)))
        for _ in range(80)
    ]
    texts += [f"{passage} {generate_text(100 + n, 5 + n)}" for n in range(40)]
    words = generate_text(3, 104).split()
    texts += [" ".join(words), " ".join(words[:79]), " ".join(words[26:])]
    texts += ["A b", "a\tB\n", "a b c", "É", "é", "a b a b a b a b", "b a b a b a"]
    rows = [*enumerate(texts), *edge_case_rows(), (None, "a b")]
    result_df = find_near_duplicates(with_clashing_columns(documents(strained, rows)))
    assert_same_rows(result_df, list(brute_force(rows)))


def test_keeps_exactly_one_row_per_duplicate_cluster(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    expected = [
        (3, replace_words(text, 9)),
        (None, other_text),
        (8, None),
        (8, None),
        (9, " "),
    ]
    duplicates = [
        (3, replace_words(text, 9)),
        (4, text),
        (5, text),
        (None, text),
        (None, other_text),
    ]
    deduped_df = drop_near_duplicates(
        with_clashing_columns(documents(spark, duplicates + expected))
    )
    assert_same_rows(deduped_df, with_clashing_columns(documents(spark, expected)))


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(find_near_duplicates(documents(spark, []))) == []


def test_query_matches_brute_force(spark, small_book):
    rows = [(row["doc_id"], row["text"]) for row in read_table_rows(small_book)]
    assert_same_rows(run_near_duplicates(spark, small_book), list(brute_force(rows)))
