"""Fuzzy matching of client names for entity resolution.

Two names match if they have the same non-null state and their normalised names (``core``) are
non-empty and within edit distance 1. To avoid pairwise comparison, each normalised name is
expanded into variants: the name itself and every single-character deletion. Then:

* exact match: both names have the same unmodified variant;
* insertion or deletion: a deletion variant of the longer name equals the shorter name;
* substitution: both names share a deletion variant with the same deletion position.

Grouping by variant finds all matches with no false positives, and scales linearly with the number
of names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    length,
    lit,
    sequence,
    substring,
    when,
    xxhash64,
)

from dealmill.functions.measures import tally
from dealmill.functions.names import name_core, remove_char_at
from dealmill.operators.components import with_component_totals
from dealmill.operators.joins import lookup_join
from dealmill.operators.skew import repartition_for_explode
from dealmill.schema import CLIENTS, FLAT_DEALS
from dealmill.sources.scratch import materialize
from dealmill.sources.tables import read_table, read_tables

NAME_KEY_COLUMNS = ["state", "core"]
VARIANT_KEY_COLUMNS = ["form_high", "form_low"]
NO_DELETION = 0


def group_duplicate_clients(clients: DataFrame) -> DataFrame:
    """Assign each client the minimum id and size of its connected component of name matches."""
    normalized_clients = clients.select(
        "client_id", "state", name_core("client_name").alias("core")
    )
    name_keys = materialize(
        _aggregate_name_keys(normalized_clients, "client_id"), "spellings"
    )

    # Distinct names sharing a variant differ from it by one character, so the alphabet size bounds
    # their number.
    unmodified_name_id = F.min(when(col("gap") == NO_DELETION, col("first_id")))
    match_id = coalesce(
        unmodified_name_id.over(Window.partitionBy(*VARIANT_KEY_COLUMNS)),
        F.min("first_id").over(Window.partitionBy(*VARIANT_KEY_COLUMNS, "gap")),
    )
    edges = _generate_deletion_variants(name_keys).select(
        col("first_id").alias("a"), match_id.alias("b")
    )
    aggregates = [
        F.min("first_id").alias("group_id"),
        F.sum("rows").alias("group_size"),
    ]
    groups = with_component_totals(
        name_keys, "first_id", edges, aggregates, keep=NAME_KEY_COLUMNS
    )
    return lookup_join(
        normalized_clients, groups, NAME_KEY_COLUMNS, "left", spread_by="client_id"
    ).select(
        "client_id",
        coalesce("group_id", "client_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def match_extract_clients(extract: DataFrame, clients: DataFrame) -> DataFrame:
    """Return the candidate count and best client match for each name and state in an extract.

    The best match has the smallest edit ``distance``, with ties broken by the lowest client id.
    """
    extract_names = materialize(
        extract.filter(isnotnull("client_name"))
        .groupBy("client_name", "state")
        .agg(count("*").alias("extract_rows"), F.min("row_id").alias("row_id"))
        .withColumn("core", name_core("client_name")),
        "typed-names",
    )
    query_keys = _aggregate_name_keys(extract_names, "row_id").select(
        *NAME_KEY_COLUMNS, col("first_id").alias("sought_id")
    )
    client_keys = _aggregate_name_keys(
        clients.withColumn("core", name_core("client_name")), "client_id"
    )
    matches = query_keys.join(_find_best_matches(query_keys, client_keys), "sought_id")
    return lookup_join(
        extract_names, matches, NAME_KEY_COLUMNS, "left", spread_by="row_id"
    ).select(
        "client_name",
        "state",
        "extract_rows",
        coalesce("candidates", lit(0)).alias("candidates"),
        "client_id",
        "distance",
    )


def _find_best_matches(query_keys: DataFrame, client_keys: DataFrame) -> DataFrame:
    """Return the candidate count, best ``client_id`` and ``distance`` per matched ``sought_id``.

    Clients are pre-aggregated by variant, so the join never enumerates every matching pair.
    """
    client_variants = (
        _generate_deletion_variants(client_keys)
        .repartition(*VARIANT_KEY_COLUMNS)
        .groupBy(*VARIANT_KEY_COLUMNS, col("gap").alias("client_gap"))
        .agg(
            F.sum("rows").alias("clients"),
            tally(when(col("is_new_form"), col("rows"))).alias("clients_once"),
            F.min("first_id").alias("first_id"),
        )
    )
    deletion_pos = col("gap")
    client_deletion_pos = col("client_gap")
    is_exact_match = (deletion_pos == NO_DELETION) & (
        client_deletion_pos == NO_DELETION
    )
    match_count = (
        when(deletion_pos == client_deletion_pos, col("clients"))
        .when(deletion_pos == NO_DELETION, col("clients_once"))
        .when((client_deletion_pos == NO_DELETION) & col("is_new_form"), col("clients"))
    )
    # An exact match also joins on every deletion variant, so subtract those extra counts.
    overcount = tally(when(is_exact_match, col("clients") * col("length")))
    exact_match_id = F.min(when(is_exact_match, col("first_id")))
    # Force a sort-merge join: Spark's size estimate ignores the rows added by the explode, so it
    # would otherwise broadcast the variants.
    return (
        _generate_deletion_variants(query_keys)
        .join(client_variants.hint("merge"), VARIANT_KEY_COLUMNS)
        .filter(match_count.isNotNull())
        .groupBy("sought_id")
        .agg(
            (F.sum(match_count) - overcount).alias("candidates"),
            coalesce(exact_match_id, F.min("first_id")).alias("client_id"),
            exact_match_id.isNull().cast("int").alias("distance"),
        )
    )


def _aggregate_name_keys(df: DataFrame, id_column: str) -> DataFrame:
    """Return the row count and minimum id per non-null state and non-empty normalised name."""
    return (
        df.filter(isnotnull("state") & (col("core") != ""))
        .groupBy(*NAME_KEY_COLUMNS)
        .agg(count("*").alias("rows"), F.min(id_column).alias("first_id"))
    )


def _generate_deletion_variants(name_keys: DataFrame) -> DataFrame:
    """Explode each normalised name into itself and its single-character deletion variants.

    ``gap`` is the deletion position, or 0 for the unmodified name. Deleting either of two identical
    adjacent characters gives the same variant; ``is_new_form`` flags the first occurrence. Each
    variant and its state are hashed to 128 bits to keep rows small regardless of name length.
    """
    name, deletion_pos = col("core"), col("gap")
    variant = when(deletion_pos == NO_DELETION, name).otherwise(
        remove_char_at(name, deletion_pos)
    )
    is_first_occurrence = (deletion_pos <= 1) | (
        substring(name, deletion_pos, 1) != substring(name, deletion_pos - 1, 1)
    )
    return (
        repartition_for_explode(name_keys, *NAME_KEY_COLUMNS)
        .withColumn("length", length(name))
        .withColumn("gap", explode(sequence(lit(NO_DELETION), "length")))
        .withColumns({"form": variant, "is_new_form": is_first_occurrence})
        .withColumns(
            {
                hash_column: xxhash64(lit(hash_column), "state", "form")
                for hash_column in VARIANT_KEY_COLUMNS
            }
        )
        .drop("form", *NAME_KEY_COLUMNS)
    )


def run_client_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group duplicate client records that refer to the same company."""
    return group_duplicate_clients(read_table(spark, source, CLIENTS))


def run_extract_client_match(spark: SparkSession, source: str) -> DataFrame:
    """Match client names in the flat extract to existing clients."""
    return match_extract_clients(*read_tables(spark, source, FLAT_DEALS, CLIENTS))
