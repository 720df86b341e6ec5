"""Skew-resistant many-to-one joins."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import lru_cache
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from dealmill.operators.skew import fits_broadcast, find_hot_key_shares
from dealmill.session import shuffle_partitions
from dealmill.sources.tables import StarSchema

MAX_PUSHED_KEYS = 256
SALTS_PER_PARTITION = 4


def join_nulls_equal(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on same-named columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str = "deal_id",
    nulls_equal: bool = False,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a ``dimension`` with one row per join key (inner, left, semi or anti).

    Spark broadcasts a dimension that is within the broadcast threshold. Otherwise the facts are
    shuffled, and hot keys, including null, are salted by the ``spread_by`` column to distribute
    them across tasks. Only the dimension rows of hot keys are replicated, each in proportion to
    its share of the facts.

    Pass ``profile`` to detect hot keys from a DataFrame that is cheaper to read than the facts.
    """
    keys = [on] if isinstance(on, str) else list(on)
    join_fn = join_nulls_equal if nulls_equal else DataFrame.join
    if fits_broadcast(dimension):
        return join_fn(facts, dimension, keys, how)
    (shares,) = find_hot_key_shares(facts if profile is None else profile, keys)
    return _salted_join(facts, dimension, keys, shares, spread_by, how, join_fn)


def left_join_dimensions(
    deals: DataFrame,
    dimensions: Mapping[str, DataFrame],
    profile: DataFrame | None = None,
) -> DataFrame:
    """Left join each dimension on its key like ``lookup_join``, finding all hot keys in one pass.

    Broadcastable dimensions are joined last, so their columns are not shuffled with the deals.
    """
    shuffle_keys = [
        key for key, dimension in dimensions.items() if not fits_broadcast(dimension)
    ]
    hot_key_shares = find_hot_key_shares(
        deals if profile is None else profile, *[[key] for key in shuffle_keys]
    )
    shares_by_key = dict(zip(shuffle_keys, hot_key_shares))
    columns = [name for df in (deals, *dimensions.values()) for name in df.columns]
    for key in dict.fromkeys([*shuffle_keys, *dimensions]):
        deals = _salted_join(
            deals, dimensions[key], [key], shares_by_key.get(key, {}), "deal_id", "left"
        )
    return deals.select(*dict.fromkeys([*reversed(dimensions), *columns]))


@contextmanager
def repeated_lookup(
    facts: DataFrame, key: str, spread_by: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable inner lookup join against facts that are salted and shuffled only once."""
    num_salts = _salt_counts(facts, [key], find_hot_key_shares(facts, [key])[0])
    salted_facts = (
        _salt_facts(facts, num_salts, spread_by)
        .repartition(shuffle_partitions(facts.sparkSession), key, "_salt")
        .sortWithinPartitions(key, "_salt")
        .persist()
    )
    try:
        yield lambda dimension: salted_facts.join(
            _replicate_dimension(dimension, num_salts), [key, "_salt"]
        ).drop("_salt")
    finally:
        salted_facts.unpersist()


def filter_by_batch_keys(state: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter stored ``state`` to rows whose non-null ``key`` occurs in a stored or cached batch."""
    return prefilter_by_batch_keys(state, batch, key).join(
        batch.select(key).distinct(), key, "left_semi"
    )


def prefilter_by_batch_keys(state: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return a superset of the ``filter_by_batch_keys`` result using Parquet predicate pushdown.

    If the state is clustered by ``key``, the scan skips every page without one of the batch's keys.
    Above ``MAX_PUSHED_KEYS`` keys, a range filter is pushed down. Small state is not filtered.
    """
    return (
        state if fits_broadcast(state) else state.filter(_build_key_filter(batch, key))
    )


def prune_dimension(dimension: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Filter a large dimension to the keys of a small fact table to reduce a left join's shuffle.

    The dimension is unchanged if it is already broadcastable or the fact keys are not.
    """
    if fits_broadcast(dimension) or not fits_broadcast(facts.select(key)):
        return dimension
    return dimension.join(facts.select(key), key, "left_semi")


def with_dimension_names(
    star: StarSchema, profile: DataFrame | None = None
) -> DataFrame:
    """Add ``client_name``, ``industry``, ``region``, ``state``, ``program`` and ``rep`` to deals.

    A null or unmatched foreign key yields nulls and sets ``all_known`` to false. For ``profile``,
    see ``lookup_join``.
    """
    dimensions = {
        "program_id": star.programs.select(
            "program_id", col("program_name").alias("program")
        ),
        "rep_id": star.reps.select("rep_id", col("full_name").alias("rep")),
        "client_id": star.clients.select(
            "client_id", "client_name", "industry", "region", "state"
        ),
    }
    match_flags = {key: f"_found_{key}" for key in dimensions}
    flagged_dimensions = {
        key: prune_dimension(dimension, star.deals, key).withColumn(
            match_flags[key], lit(True)
        )
        for key, dimension in dimensions.items()
    }
    all_known = expr(
        " AND ".join(f"{flag} IS NOT NULL" for flag in match_flags.values())
    )
    enriched = left_join_dimensions(star.deals, flagged_dimensions, profile)
    return enriched.withColumn("all_known", all_known).drop(*match_flags.values())


def _salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: list[str],
    shares: Mapping[int, float],
    spread_by: str,
    how: str,
    join_fn: Callable[..., DataFrame] = DataFrame.join,
) -> DataFrame:
    if not shares:
        return join_fn(facts, dimension, keys, how)
    num_salts = _salt_counts(facts, keys, shares)
    salted_inputs = _salt_facts(facts, num_salts, spread_by), _replicate_dimension(
        dimension, num_salts
    )
    return join_fn(*salted_inputs, [*keys, "_salt"], how).drop("_salt")


def _salt_counts(
    facts: DataFrame, keys: Sequence[str], shares: Mapping[int, float]
) -> Column:
    """Return each key's salt count: its share of the total salts, rounded up to a power of two."""
    total_salts = SALTS_PER_PARTITION * shuffle_partitions(facts.sparkSession)
    hashes_by_salt_count = defaultdict(list)
    for hot_hash, share in shares.items():
        hashes_by_salt_count[2 ** max(1, ceil(log2(share * total_salts)))].append(
            hot_hash
        )
    key_hash = xxhash64(*[col(key).cast(facts.schema[key].dataType) for key in keys])
    counts = [
        when(key_hash.isin(hashes), count)
        for count, hashes in hashes_by_salt_count.items()
    ]
    return coalesce(*counts, lit(1))


def _salt_facts(facts: DataFrame, num_salts: Column, spread_by: str) -> DataFrame:
    return facts.withColumn("_salt", pmod(F.hash(spread_by), num_salts))


def _replicate_dimension(dimension: DataFrame, num_salts: Column) -> DataFrame:
    return dimension.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))


@lru_cache(maxsize=8)
def _build_key_filter(batch: DataFrame, key: str) -> Column:
    """Build a key predicate, memoized per DataFrame because one batch filters several tables.

    Collecting distinct keys shuffles them all, so it is only tried if estimated cardinality is low.
    """
    keys = batch.select(key).dropna()
    min_key, max_key, approx_count = keys.agg(
        F.min(key), F.max(key), approx_count_distinct(key)
    ).first()
    if approx_count <= 2 * MAX_PUSHED_KEYS:
        key_values = [
            row[0] for row in keys.distinct().limit(MAX_PUSHED_KEYS + 1).collect()
        ]
        if len(key_values) <= MAX_PUSHED_KEYS:
            return _equals_any(col(key), key_values)
    return col(key).between(min_key, max_key)


def _equals_any(column: Column, values: Sequence[object]) -> Column:
    """Build a balanced OR tree of equalities, as Parquet reduces a long ``IN`` list to a range."""
    if len(values) < 2:
        return column == values[0] if values else lit(False)
    mid = len(values) // 2
    return _equals_any(column, values[:mid]) | _equals_any(column, values[mid:])
