"""Corpus table readers, column expressions and staging helpers shared by all operators."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    first,
    greatest,
    lit,
    md5,
    regexp_extract_all,
    struct,
    transform,
    unhex,
)

from dealmill.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_STAGING_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def read_corpus_table(
    spark: SparkSession, source: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{source}/{table_name}.parquet")


def tokenizer_file(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / filename)


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions. Null text becomes empty."""
    return documents.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def text_id() -> Column:
    """Return a 128-bit hash of the text. Unlike ``doc_id``, it is never null or ambiguous."""
    return unhex(md5(text_or_empty())).alias("text_id")


def extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def deduplicate_texts(documents: DataFrame, key: Column) -> DataFrame:
    """Return one ``text`` per ``key``. Map-side aggregation drops duplicates before the shuffle."""
    return select_id_and_text(documents).groupBy(key).agg(first("text").alias("text"))


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Expand the ``row`` struct, adding ``columns`` or replacing fields of the same name."""
    row_fields = {name: col("row")[name] for name in df.schema["row"].dataType.names}
    return df.select(
        *[value.alias(name) for name, value in {**row_fields, **columns}.items()]
    )


def skew_aware_join(
    facts: DataFrame, dimension: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split a skewed key across tasks.

    AQE only splits joins where both sides come directly from a shuffle. Recomputing the join key
    prevents Spark from reusing the partitioning of a dimension that was just aggregated.
    """
    return facts.join(
        dimension.withColumn(join_key, greatest(join_key, join_key)), join_key, how
    )


def stage(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and clean up its shuffle files."""
    conf = df.sparkSession.conf
    original_conf = {key: conf.get(key, None) for key in _STAGING_CONF}
    try:
        for key, value in _STAGING_CONF.items():
            conf.set(key, value)
        return materialize(df, label, compression)
    finally:
        for key, value in original_conf.items():
            conf.unset(key)
            if value is not None:
                conf.set(key, value)
