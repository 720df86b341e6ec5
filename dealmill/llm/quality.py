"""Quality rules: two fixed thresholds, then robust outlier detection per language and source.

Everything here is a built-in Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    btrim,
    col,
    concat_ws,
    explode,
    expr,
    flatten,
    get,
    isnull,
    length,
    lit,
    min_by,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from dealmill.llm.corpus import (
    let,
    read_corpus_table,
    stage,
    text_or_empty,
    unpack_row,
    pack_row,
    extract_words,
)
from dealmill.llm.mcd import chi_square_quantile, fit_mcd, squared_distance

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_DOCUMENTS_PER_FIT = 50
FALSE_REJECTION_RATE = 1e-5

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Features for multivariate outlier detection, each mapped to its minimum meaningful scale.
# The log and arcsine square root transforms stabilise the variance of ratios and proportions.
STATISTICS = {
    "ln(word_chars / n_words)": 0.08,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_capitals / word_chars))": 0.05,
    "asin(sqrt(n_non_letters / word_chars))": 0.06,
    "asin(sqrt(n_repeat_words / n_words))": 0.15,
    "asin(sqrt(n_dup_lines / n_lines))": 0.2,
}


def assess_quality(
    documents: DataFrame,
    min_documents: int = MIN_DOCUMENTS_PER_FIT,
    false_rejection_rate: float = FALSE_REJECTION_RATE,
) -> DataFrame:
    """Return ``doc_id``, the ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``distance`` per row.

    A document fails the base rules if it has under 50 words, or over half of its words are in
    repeated trigrams. A minimum covariance determinant (MCD) model is fitted to the rest per
    ``lang`` and ``source``. A document is rejected if its robust Mahalanobis distance is above the
    threshold that normally distributed data would exceed at most at ``false_rejection_rate``.

    A source with fewer than ``min_documents`` to fit falls back to its language's model. If that
    group is also too small, the distance is null and only the fixed thresholds apply. A null
    language or source forms its own group. A null or empty text has no words and fails. Texts are
    not truncated, duplicate rows each count, and equal features give equal results. Null and
    duplicate ids pass through, other columns are ignored, and an empty input returns no rows.
    """
    assessed_df = _apply_quality_rules(
        documents, col("doc_id"), min_documents, false_rejection_rate
    )
    return assessed_df.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "distance"
    )


def drop_low_quality(
    documents: DataFrame,
    min_documents: int = MIN_DOCUMENTS_PER_FIT,
    false_rejection_rate: float = FALSE_REJECTION_RATE,
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all their original columns."""
    assessed_df = _apply_quality_rules(
        documents, pack_row(), min_documents, false_rejection_rate
    )
    return unpack_row(assessed_df.filter("kept"))


def run_quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Assess the quality of every document against others with the same language and source."""
    return assess_quality(read_corpus_table(spark, source))


def _apply_quality_rules(
    documents: DataFrame,
    passthrough_col: Column,
    min_documents: int,
    false_rejection_rate: float,
) -> DataFrame:
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    features_df = stage(
        _compute_text_counts(documents, passthrough_col), "text-counts"
    ).withColumns(
        {
            "base_failed": (col("n_words") < MIN_WORDS) | too_repetitive,
            "x": when(col("n_words") > 0, array(*map(expr, STATISTICS))),
        }
    )
    fits_df = stage(
        _fit_per_origin(features_df.filter("not base_failed"), min_documents),
        "origin-fits",
    )
    max_distance = chi_square_quantile(1 - false_rejection_rate, len(STATISTICS)) ** 0.5
    is_inlier = isnull("distance") | (col("distance") <= max_distance)
    return (
        features_df.join(fits_df, "origin", "left")
        .withColumn("distance", sqrt(F.abs(squared_distance(len(STATISTICS)))))
        .withColumn("kept", ~col("base_failed") & is_inlier)
    )


def _fit_per_origin(features_df: DataFrame, min_documents: int) -> DataFrame:
    """Fit an MCD model per language and source, falling back to the pooled language-level fit."""
    source_key = struct("origin.lang", "origin.source", lit(False).alias("pooled"))
    pooled_key = struct(
        "origin.lang", lit("").alias("source"), lit(True).alias("pooled")
    )
    group_key = explode(array(source_key, pooled_key)).alias("group")
    fits_df = fit_mcd(
        features_df.select(group_key, "x"), list(STATISTICS.values()), min_documents
    )
    candidates_df = (
        features_df.select("origin")
        .distinct()
        .select("origin", group_key)
        .join(fits_df, "group")
    )
    preferred_fit = min_by(struct("center", "precision"), "group.pooled").alias("fit")
    return candidates_df.groupBy("origin").agg(preferred_fit).select("origin", "fit.*")


def _compute_text_counts(documents: DataFrame, passthrough_col: Column) -> DataFrame:
    text = text_or_empty()
    whitespace = lit(" \t\x0b\x0c\r")
    tokens_df = documents.select(
        passthrough_col,
        struct(*[col(c).cast("string").alias(c) for c in ("lang", "source")]).alias(
            "origin"
        ),
        extract_words(text).alias("words"),
        F.filter(split(text, "\n"), lambda line: btrim(line, whitespace) != "").alias(
            "lines"
        ),
    ).withColumn("chars", concat_ws("", "words"))
    counts = {
        "n_words": size("words"),
        "word_chars": length("chars"),
        "n_symbols": regexp_count("chars", lit(r"[#*$%&|<>]")),
        "n_capitals": regexp_count("chars", lit(r"\p{Lu}")),
        "n_non_letters": regexp_count("chars", lit(r"[^\p{L}\p{M}]")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": let(col("words"), _count_repeated_trigram_words),
    }
    bigint_counts = {name: count.cast("bigint") for name, count in counts.items()}
    return tokens_df.withColumns(bigint_counts).drop("words", "lines", "chars")


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count words in repeated trigrams. Sorting groups duplicates, so long texts stay cheap."""

    def build_trigram(position: Column) -> Column:
        trigram_text = concat_ws(
            " ", words[position], words[position + 1], words[position + 2]
        )
        return struct(trigram_text.alias("spelled"), position.alias("place"))

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            prev_text, next_text = (
                get(sorted_trigrams, index + offset)["spelled"] for offset in (-1, 1)
            )
            return (trigram["spelled"] == prev_text) | (trigram["spelled"] == next_text)

        starts = F.filter(sorted_trigrams, is_duplicate)["place"]
        positions = flatten(
            transform(starts, lambda start: array(start, start + 1, start + 2))
        )
        return size(array_distinct(positions))

    trigrams = transform(sequence(lit(0), size(words) - 3), build_trigram)
    return when(
        size(words) > 3, let(sort_array(trigrams), count_covered_words)
    ).otherwise(0)
