"""Change data capture (CDC) operators for the deal change feed.

Each change is either a full after-image of the deal or a delete. Conflicts are resolved by
last-write-wins on event time, so out-of-order and duplicate delivery do not affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, lit, stack, struct

from dealmill.operators.rows import last_per_key, union_by_name

DELETE = "delete"
INSERT = "insert"
EDIT_ORDER = ("changed_at", "change_id")
VERSION_COLUMNS = ("deal_id", *EDIT_ORDER, "op")


def is_live(op_col: str = "op") -> Column:
    """Return true unless the version is a delete. Initial snapshot rows have no op and are live."""
    return ~col(op_col).eqNullSafe(DELETE)


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each deal, including deletes."""
    return last_per_key(changes, ["deal_id"], EDIT_ORDER)


def apply_latest(deals: DataFrame, latest: DataFrame) -> DataFrame:
    """Merge ``latest_changes`` output into deals and add ``last_change_id`` (null if unchanged)."""
    unchanged = deals.join(latest.select("deal_id"), "deal_id", "left_anti")
    upserts = latest.filter(is_live()).withColumnRenamed("change_id", "last_change_id")
    return union_by_name([unchanged, upserts.select(*deals.columns, "last_change_id")])


def apply_changes(deals: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the deals after applying all changes."""
    return apply_latest(deals, latest_changes(changes)).drop("last_change_id")


def corrections(
    initial_state: DataFrame, changes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the retractions and additions that each step of a feed applies to the deal table.

    ``changes`` has a non-null ``step`` marking when each change arrived, such as a week or a batch.
    ``initial_state`` is the state before the first step: deal rows, earlier changes or both.
    When a step gives a deal a newer version, the old ``columns`` are emitted with ``sign`` -1 and
    the new ones with +1. These signed rows maintain any sum or count exactly, and only the
    affected deals are shuffled.
    """
    affected = initial_state.join(
        changes.select("deal_id").distinct(), "deal_id", "left_semi"
    )
    version = struct(*EDIT_ORDER, "op", *columns)
    latest_per_step = (
        union_by_name([affected, changes])
        .groupBy("deal_id", "step")
        .agg(F.max(version).alias("new"))
    )
    preceding_window = (
        Window.partitionBy("deal_id")
        .orderBy(asc_nulls_first("step"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newer_versions = latest_per_step.withColumn(
        "old", F.max("new").over(preceding_window)
    ).filter(
        col("step").isNotNull() & (col("old").isNull() | (col("new") > col("old")))
    )
    signed_versions = stack(lit(2), lit(-1), "old", lit(1), "new").alias(
        "sign", "version"
    )
    return (
        newer_versions.select("step", signed_versions)
        .filter(col("version").isNotNull() & is_live("version.op"))
        .select("step", "sign", *[f"version.{name}" for name in columns])
    )
