import numpy as np
import pytest

from dealmill.llm.maxscore import Segment, quantize, run_top_k_search, top_k_search
from dealmill.sql_files import load_sql
from tests.helpers import assert_same_rows, make_df, collect_tuples
from tests.llm.corpora import run_corpus_sql, with_clashing_columns

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, candidates, k):
    def filter_valid(rows):
        return [
            (i, v) for i, v in rows if i is not None and v is not None and None not in v
        ]

    for query_id, query in filter_valid(queries):
        scored = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in filter_valid(candidates)
            if vec_id != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -neg_score


@pytest.mark.parametrize("low, high", [(-2, 3), (-100, 101), (0, 50)])
def test_search_across_shards_and_blocks_matches_brute_force(spark, low, high):
    rng = np.random.default_rng(high)
    rows = list(
        zip(rng.permutation(3000).tolist(), rng.integers(low, high, (3000, 8)).tolist())
    )
    edge_cases = [
        rows[0],
        (5001, None),
        (5002, [1, None]),
        (5003, []),
        (5004, [-9] * 12),
        (None, [99]),
    ]
    queries = rows[:20] + edge_cases
    candidates = rows + edge_cases
    dfs = [
        with_clashing_columns(make_df(spark, VECTORS_SCHEMA, side))
        for side in (queries, candidates)
    ]
    result_df = top_k_search(*dfs, k=4, vectors_per_shard=1200, queries_per_block=10)
    assert_same_rows(result_df, list(brute_force_top_k(queries, candidates, 4)))


def test_segment_returns_only_scores_above_threshold():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-9, 10, (500, 12)) * (rng.random((500, 12)) < 0.4)
    segment = Segment.of(np.arange(500), vectors)
    for query in vectors[:30]:
        for threshold in (-50, 0, 40, 10_000):
            ids, scores = segment.beating(query, threshold)
            assert ids.tolist() == np.flatnonzero(vectors @ query > threshold).tolist()
            assert scores.tolist() == (vectors[ids] @ query).tolist()


def test_quantize_floors_components_and_nulls_invalid_values(spark):
    rows = [(1, [0.5, -0.001, float("nan"), float("-inf"), None, 3e38]), (2, None)]
    vectors_df = quantize(make_df(spark, "vec_id bigint, embedding array<float>", rows))
    assert collect_tuples(vectors_df) == [
        (1, [128, -1, None, None, None, None]),
        (2, None),
    ]


def test_handles_empty_input_and_fewer_than_k_candidates(spark):
    small_df = make_df(spark, VECTORS_SCHEMA, [(1, [2]), (2, [-3])])
    empty_df = make_df(spark, VECTORS_SCHEMA, [])
    assert_same_rows(top_k_search(small_df, small_df), [(1, 1, 2, -6), (2, 1, 1, -6)])
    assert top_k_search(small_df, empty_df).isEmpty()
    assert top_k_search(empty_df, small_df).isEmpty()


def test_raises_on_score_overflow(spark):
    overflow_df = make_df(spark, VECTORS_SCHEMA, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(Exception, match="smaller scale"):
        top_k_search(overflow_df, overflow_df).collect()


def test_query_matches_reference_sql(spark, small_book):
    expected = run_corpus_sql(small_book, load_sql("llm", "top_k_search"))
    assert_same_rows(run_top_k_search(spark, small_book), expected)
