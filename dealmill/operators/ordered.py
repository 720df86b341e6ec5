"""Skew-resistant running aggregates and lag values within groups of any size.

A window function processes each group in a single task. ``OrderedGroups`` instead range-partitions
hot groups into consecutive slices, evaluates the window within each slice, and combines the result
with the aggregate of the group's preceding slices. Other groups are not split and need one shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from dealmill.functions.columns import ColumnOrName
from dealmill.operators.joins import join_nulls_equal
from dealmill.operators.skew import find_hot_key_hashes
from dealmill.sources.scratch import materialize

_SLICE = "_slice"
_UNSLICED = -1


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over a group, with a function to merge two partial results."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]
    include_current: bool

    def over(self, window: WindowSpec) -> Column:
        frame_end = Window.currentRow if self.include_current else -1
        return self.aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )


def running_sum(value: ColumnOrName, include_current: bool = True) -> RunningAggregate:
    """Return a cumulative sum, which is null until the first non-null value."""
    return RunningAggregate(
        value, F.sum, lambda a, b: coalesce(a + b, a, b), include_current
    )


def running_max(value: ColumnOrName, include_current: bool = True) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest, include_current)


def position() -> RunningAggregate:
    """Return the 1-based row number within the group."""
    return running_sum(lit(1))


def previous_row(*columns: str) -> RunningAggregate:
    """Return the previous row as a struct. ``columns`` must start with the ascending sort keys."""
    return running_max(struct(*columns), include_current=False)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, which must have no ties in a group."""

    sliced_rows: DataFrame
    keys: Sequence[str]
    order: Sequence[ColumnOrName]
    has_slices: bool

    @classmethod
    def many(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[ColumnOrName],
        profile: DataFrame | None = None,
    ) -> OrderedGroups:
        """Group by high-cardinality keys, such as client or deal, slicing only the hot groups.

        Pass ``profile`` to detect hot keys from a DataFrame that is cheaper to read than ``df``.
        """
        unsliced = df.withColumn(_SLICE, lit(_UNSLICED))
        hot_hashes = find_hot_key_hashes(df if profile is None else profile, keys)
        if not hot_hashes:
            return cls(unsliced, keys, order, has_slices=False)
        is_hot = xxhash64(*keys).isin(hot_hashes)
        sliced = _assign_range_slices(df.filter(is_hot), keys, order)
        return cls(
            unsliced.filter(~is_hot).unionByName(sliced), keys, order, has_slices=True
        )

    @classmethod
    def few(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
    ) -> OrderedGroups:
        """Group by low-cardinality keys (e.g. region or program) or no key, slicing every group."""
        return cls(_assign_range_slices(df, keys, order), keys, order, has_slices=True)

    @property
    def rows(self) -> DataFrame:
        return self.sliced_rows.drop(_SLICE)

    def with_running(self, **aggregates: RunningAggregate) -> OrderedGroups:
        """Add running aggregates. Chained calls may build on each other and share one shuffle."""
        slice_window = Window.partitionBy(*self.keys, _SLICE).orderBy(*self.order)
        df = self.sliced_rows.withColumns(
            {name: spec.over(slice_window) for name, spec in aggregates.items()}
        )
        if self.has_slices:
            carry_cols = {name: f"_carried_{name}" for name in aggregates}
            carry_df = self._carry(aggregates).withColumnsRenamed(carry_cols)
            # At most one group spans each boundary, so there are fewer carry rows than partitions.
            df = join_nulls_equal(df, broadcast(carry_df), [*self.keys, _SLICE], "left")
            df = df.withColumns(
                {
                    name: spec.combine(col(carry_cols[name]), col(name))
                    for name, spec in aggregates.items()
                }
            ).drop(*carry_cols.values())
        return replace(self, sliced_rows=df)

    def _carry(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """For each slice after a group's first, aggregate over the group's preceding slices."""
        group_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
        return (
            self.sliced_rows.filter(col(_SLICE) != _UNSLICED)
            .groupBy(*self.keys, _SLICE)
            .agg(
                *[
                    spec.aggregate(spec.value).alias(name)
                    for name, spec in aggregates.items()
                ]
            )
            .select(
                *self.keys,
                _SLICE,
                count("*").over(preceding_window).alias("_earlier_slices"),
                *[
                    spec.aggregate(name).over(preceding_window).alias(name)
                    for name, spec in aggregates.items()
                ],
            )
            .filter(col("_earlier_slices") > 0)
            .drop("_earlier_slices")
        )


def _assign_range_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition into even, numbered slices, materializing to keep sampled bounds stable."""
    partitioned = df.repartitionByRange(*keys, *order)
    return materialize(partitioned.withColumn(_SLICE, spark_partition_id()), "slices")
