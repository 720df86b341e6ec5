"""Size estimation for broadcasting and repartitioning, and hot key detection."""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, desc, lit, posexplode, xxhash64

from dealmill.session import shuffle_partitions

HOT_KEY_ROWS_SETTING = "spark.dealmill.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000
MAX_HOT_KEYS = 2_000
SAMPLED_ROWS_PER_HOT_KEY = 200
BYTES_PER_EXPANDING_TASK = 32 * 1024
REPARTITION_BYTES_RANGE = range(1 << 20, 16 << 20)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, as in ``explain("cost")``, without running a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def estimate_partition_count(rows: DataFrame, bytes_per_partition: int) -> int:
    """Enough partitions of about that size for ``rows``, up to ``spark.sql.shuffle.partitions``."""
    num_partitions = estimate_size_bytes(rows) // bytes_per_partition + 1
    return min(num_partitions, shuffle_partitions(rows.sparkSession))


def repartition_for_explode(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key into small partitions, because Spark cannot anticipate the row fan-out."""
    return rows.repartition(
        estimate_partition_count(rows, BYTES_PER_EXPANDING_TASK), *keys
    )


def repartition_small_table(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a table of a few megabytes so that expensive work does not run in one task."""
    if estimate_size_bytes(rows) not in REPARTITION_BYTES_RANGE:
        return rows
    return rows.repartition(
        estimate_partition_count(rows, REPARTITION_BYTES_RANGE.start // 4), key
    )


def find_hot_key_shares(
    rows: DataFrame, *key_sets: Sequence[str]
) -> list[dict[int, float]]:
    """For each set of columns, find the keys with more rows than ``spark.dealmill.hotKeyRows``.

    Each result maps a key's ``xxhash64`` to its share of all rows, estimated from a single sample.
    This only affects partitioning, so a missed key or a hash collision cannot change query
    results. Keys outside the ``MAX_HOT_KEYS`` most frequent are too small to need splitting.
    """
    threshold = int(
        rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    return (
        _sample_key_shares(rows, tuple(map(tuple, key_sets)), threshold)
        if key_sets
        else []
    )


def find_hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    return list(find_hot_key_shares(rows, keys)[0])


@lru_cache(maxsize=8)
def _sample_key_shares(
    rows: DataFrame, key_sets: tuple[tuple[str, ...], ...], threshold: int
) -> list[dict[int, float]]:
    """Estimate hot key shares, memoized per DataFrame because iterative jobs join it repeatedly."""
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / threshold)
    total_count_key = lit(0).cast("bigint")
    hashes = array(*[xxhash64(*keys) for keys in key_sets], total_count_key)
    top_counts = (
        rows.select(*dict.fromkeys(key for keys in key_sets for key in keys))
        .sample(fraction, seed=0)
        .select(posexplode(hashes).alias("key_set", "key_hash"))
        .groupBy("key_set", "key_hash")
        .count()
        .filter(col("count") > threshold * fraction)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS * len(key_sets) + 1)
        .collect()
    )
    return [
        {
            key: count / top_counts[0]["count"]
            for set_index, key, count in top_counts
            if set_index == i
        }
        for i in range(len(key_sets))
    ]
