from collections import Counter

import numpy as np
import pytest

from dealmill.llm.mcd import chi_square_quantile, fit_mcd
from dealmill.llm.quality import assess_quality, drop_low_quality, run_quality_rules
from dealmill.sql_files import load_sql
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    run_corpus_sql,
    read_table_rows,
    with_clashing_columns,
    split_words,
)


def expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        num_duplicate_lines,
        len(repeated),
        failed,
    )


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.5, 6) == pytest.approx(5.348, abs=1e-3)
    assert chi_square_quantile(0.999, 3) == pytest.approx(16.266, abs=1e-3)


def test_mcd_fit_is_robust_to_large_outlier_cluster(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.9, 0], [0.9, 1, 0], [0, 0, 4]])
    inliers = rng.multivariate_normal([1, 2, 3], covariance, 6000)
    outliers = rng.normal([6, -3, 3], 1.5, (2500, 3))
    groups = {
        "clean": inliers,
        "spoiled": np.vstack([inliers, outliers]),
        "tiny": inliers[:5],
    }
    rows = [(name, x) for name, points in groups.items() for x in points.tolist()]
    points_df = make_df(spark, "group string, x array<double>", rows)
    fits = {
        fit.group: fit
        for fit in fit_mcd(points_df, [0.01] * 3, min_points=20).collect()
    }

    assert set(fits) == {"clean", "spoiled"}
    fitted_covariance = np.linalg.inv(np.reshape(fits["clean"].precision, (3, 3)))
    assert fitted_covariance == pytest.approx(covariance, abs=0.5)
    assert fits["spoiled"].center == pytest.approx([1, 2, 3], abs=0.15)


def test_edge_case_counts_match_reference(spark):
    short_texts = ["a a a a", "a b c", "a b c x a b c", "x\n \nx\n \nx\r\n#*$%&|<>!"]
    rows = [*edge_case_rows(), *enumerate(short_texts)]
    results = assess_quality(with_clashing_columns(documents(spark, rows))).collect()
    assert_same_rows(
        [row[:7] for row in results], [(i, *expected_counts(text)) for i, text in rows]
    )
    assert all(row.distance is None and row.kept != row.base_failed for row in results)


def test_detects_outliers_per_source(strained):
    def generate_table_text(seed):
        return " | ".join(generate_text(seed, 150).split())

    inliers = [(n, generate_text(n, 60 + 5 * n), "en", None) for n in range(200)]
    inliers += [(n, generate_table_text(n), "en", "tables") for n in range(200, 260)]
    inliers += [
        (300, generate_text(300, 30_000), "en", None),
        (None, generate_text(301, 150), "en", "rare"),
    ]
    outliers = [
        (400, generate_table_text(400), "en", None),
        (401, generate_text(401, 150).upper(), "en", None),
        (402, generate_text(402, 150), "en", "tables"),
        (403, generate_table_text(403), "en", "rare"),
        (404, None, None, None),
    ]
    filtered_df = drop_low_quality(
        with_clashing_columns(documents(strained, inliers + outliers))
    )
    assert_same_rows(filtered_df, with_clashing_columns(documents(strained, inliers)))


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql_and_quality_labels(spark, medium_book):
    results = {
        row.doc_id: row for row in run_quality_rules(spark, medium_book).collect()
    }
    expected = run_corpus_sql(medium_book, load_sql("llm", "text_counts"))
    assert_same_rows([row[:7] for row in results.values()], expected)

    kept_by_label = {0: [], 1: []}
    for label in read_table_rows(medium_book, "labels"):
        if not results[label["doc_id"]].base_failed:
            kept_by_label[label["quality"]].append(results[label["doc_id"]].kept)
    assert np.mean(kept_by_label[1]) > 0.97 and np.mean(kept_by_label[0]) < 0.2
