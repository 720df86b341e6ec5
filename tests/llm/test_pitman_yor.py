import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from dealmill.llm import seating
from dealmill.llm.parcels import MessageRouter
from dealmill.llm.pitman_yor import Sampler, run_language_model_scores, score_documents
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    documents,
    lower_ascii,
    edge_case_rows,
    generate_text,
    read_table_rows,
    with_clashing_columns,
    split_words,
)

FAST_SAMPLER = Sampler(
    burn_in=1, samples=2, text_bytes_per_block=4_000, records_per_shard=9_000
)
SINGLE_SAMPLE_SAMPLER = Sampler(burn_in=0, samples=1)


def unigram_baseline(rows, is_held_out):
    docs = [[*split_words(lower_ascii(text)), None] for _, text in rows]
    train_docs = [
        tokens for (doc_id, _), tokens in zip(rows, docs) if not is_held_out(doc_id)
    ]
    counts = Counter(token for tokens in train_docs for token in tokens)
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for (doc_id, _), tokens in zip(rows, docs):
        score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        num_known = sum(token in counts for token in tokens)
        yield doc_id, is_held_out(doc_id), len(tokens), num_known, counts.total(), score


def test_stirling_numbers_match_enumerated_seating_weights():
    weights = {(): 1.0}
    for _ in range(6):
        prev_weights, weights = weights, Counter()
        for tables, weight in prev_weights.items():
            weights[(*tables, 1)] += weight
            for i, size in enumerate(tables):
                weights[(*tables[:i], size + 1, *tables[i + 1 :])] += weight * (
                    size - 0.75
                )
    expected = [
        sum(w for tables, w in weights.items() if len(tables) == t) for t in range(7)
    ]
    assert np.exp(seating.log_stirling_numbers(0.75, 6)[6]) == pytest.approx(expected)


@pytest.mark.parametrize("customers", [2, 37, 513, 1500])
@pytest.mark.parametrize("rate", [0.5, 30.0, 5000.0])
def test_table_counts_follow_their_conditional_distribution(customers, rate):
    table_counts = np.arange(customers + 1)
    log_weights = seating.log_stirling_numbers(0.75, customers)[
        -1
    ] + table_counts * math.log(rate)
    probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = probs @ table_counts
    std = math.sqrt(probs @ (table_counts - mean) ** 2)

    counts_and_rates = np.full(4000, customers), np.full(4000, rate)
    samples = seating.sample_tables(*counts_and_rates, 0.75, np.random.default_rng(0))
    assert samples.mean() == pytest.approx(mean, abs=0.15 * std + 0.01)
    assert samples.std() == pytest.approx(std, rel=0.1, abs=0.02)


def test_predictions_approximate_empirical_frequencies_per_context(strained):
    rng, words = random.Random(0), list("abcdef")
    cycles = [
        (words * 40)[rng.randrange(6) :][: rng.randint(1, 200)] for _ in range(200)
    ]
    eval_texts = ["", *words, "unseen", "a b c d", "d c b a"]
    eval_texts += [f"a {word}" for word in [*words, "unseen"]]
    rows = [*enumerate(map(" ".join, cycles)), *enumerate(eval_texts, 1000)]
    scored_df = score_documents(
        documents(strained, rows), col("doc_id") >= 1000, FAST_SAMPLER
    )
    held_out = scored_df.filter("held_out").collect()
    probs = {eval_texts[row.doc_id - 1000]: 10**row.score for row in held_out}

    assert probs["a b c d"] > 1e6 * probs["d c b a"]
    assert probs["a b"] > 1000 * probs["a c"] > 0
    start_counts = Counter(c[0] for c in cycles)
    end_counts = Counter(c[-1] for c in cycles)
    word_counts = Counter(word for cycle in cycles for word in cycle)
    for word in words:
        observed = (
            start_counts[word] / len(cycles) * end_counts[word] / word_counts[word]
        )
        assert probs[word] == pytest.approx(observed, rel=0.1)


def test_relaying_messages_does_not_change_scores(spark):
    df = documents(spark, [(n, generate_text(n, 150)) for n in range(40)])
    sampler = Sampler(
        burn_in=0, samples=1, text_bytes_per_block=4_000, records_per_shard=500
    )
    direct_df, relayed_df = (
        score_documents(df, col("doc_id") % 4 == 0, replace(sampler, fan_out=fan_out))
        for fan_out in (512, 3)
    )
    assert MessageRouter(13, fan_out=3).relays == 2
    assert_same_rows(relayed_df, direct_df)


def test_edge_case_rows_have_exact_counts_and_valid_scores(spark):
    rows = [*edge_case_rows(), (1, "A b É"), (2, "a B É"), (3, "a b é never")]
    df = with_clashing_columns(documents(spark, rows))
    scored = score_documents(df, col("doc_id") == 3, FAST_SAMPLER).collect()
    assert_same_rows(
        [row[:6] for row in scored], list(unigram_baseline(rows, lambda i: i == 3))
    )
    scores = {row.doc_id: row.score for row in scored}
    assert scores[1] == scores[2] and scores[9001] == scores[9002] == scores[9003]
    assert all(-math.inf < row.score < 0 and row.perplexity > 1 for row in scored)


@pytest.mark.parametrize("rows", [[], [(1, "some words"), (2, None)]])
def test_all_tokens_are_unknown_without_training_data(spark, rows):
    scored_df = score_documents(
        documents(spark, rows), lit(True), SINGLE_SAMPLE_SAMPLER
    )
    expected = [(*row, 0.0, 1.0) for row in unigram_baseline(rows, lambda _: True)]
    assert_same_rows(scored_df, expected)


def test_query_outperforms_unigram_baseline_on_held_out_text(spark, medium_book):
    scored = run_language_model_scores(spark, medium_book).collect()
    rows = [(row["doc_id"], row["text"]) for row in read_table_rows(medium_book)]
    expected = unigram_baseline(
        rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1
    )
    assert_same_rows([row[:6] for row in scored], list(expected))
    assert sum(row.score - row.base_score for row in scored if row.held_out) > 0
