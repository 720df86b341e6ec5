"""Exact quantiles from histograms, without sorting or collecting a group's rows.

Uses the nearest-rank method: percentile ``p`` of ``n`` values is the value at 1-based rank
``ceil(p * n / 100)`` in ascending order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, when

from dealmill.functions.columns import any_of
from dealmill.operators.joins import lookup_join
from dealmill.sources.scratch import materialize


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Given a ``count`` per value, add the cumulative count ``up_to`` and group total ``in_all``."""
    running_window = Window.partitionBy(*keys).orderBy(value_col)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "up_to": F.sum("count").over(running_window),
            "in_all": F.sum("count").over(full_window),
        }
    )


def quantile(value_col: str, percentile: int) -> Column:
    """Build an aggregate expression that selects a percentile from a cumulative histogram."""
    return F.min(when(_reaches_percentile(col("up_to"), percentile), col(value_col)))


def banded_quantiles(
    df: DataFrame,
    key: str,
    value_col: str,
    percentiles: Mapping[str, int],
    bin_width: int,
) -> DataFrame:
    """Compute quantiles per non-null key when there are too many distinct values for one histogram.

    The first pass counts rows per fixed-width bin. The second counts individual values, but only
    in the bins that contain a requested quantile.
    """
    binned = df.withColumn("band", floor(col(value_col).cast("double") / bin_width))
    bin_counts = with_cumulative_counts(
        binned.groupBy(key, "band").count(), [key], "band"
    )
    count_below = col("up_to") - col("count")
    contains_percentile = [
        _reaches_percentile(col("up_to"), p) & ~_reaches_percentile(count_below, p)
        for p in percentiles.values()
    ]
    target_bins = bin_counts.filter(any_of(contains_percentile))
    target_bins = materialize(
        target_bins.select(key, "band", "in_all", count_below.alias("below")), "bands"
    )

    value_counts = (
        lookup_join(binned, target_bins, [key, "band"])
        .groupBy(*target_bins.columns, value_col)
        .count()
    )
    bin_window = Window.partitionBy(key, "band").orderBy(value_col)
    return (
        value_counts.withColumn("up_to", col("below") + F.sum("count").over(bin_window))
        .groupBy(key)
        .agg(
            *[
                quantile(value_col, percentile).alias(name)
                for name, percentile in percentiles.items()
            ]
        )
    )


def _reaches_percentile(count: Column, percentile: int) -> Column:
    return count * 100 >= col("in_all") * percentile
