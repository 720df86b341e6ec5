"""Deal stage history and transitions derived from the change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    count_distinct,
    count_if,
    datediff,
    inline,
    isnotnull,
    lit,
    nullif,
    struct,
    when,
)

from dealmill.functions.periods import seconds_between
from dealmill.functions.stages import is_open
from dealmill.operators.changes import DELETE, EDIT_ORDER, VERSION_COLUMNS, is_live
from dealmill.operators.ordered import (
    OrderedGroups,
    previous_row,
    running_max,
    running_sum,
)
from dealmill.operators.rows import sum_by_key, union_by_name
from dealmill.operators.skew import fits_broadcast
from dealmill.schema import CHANGES, DEALS, TIMESTAMP
from dealmill.session import shuffle_partitions
from dealmill.sources.scratch import materialize
from dealmill.sources.store import publish
from dealmill.sources.tables import read_table, read_tables


def with_previous_version(
    versions: DataFrame,
    *columns: str,
    profile: DataFrame | None = None,
    keep_copies: bool = False,
) -> OrderedGroups:
    """Deduplicate each deal's versions, sort them in edit order and add a ``before`` struct.

    ``before`` holds ``columns`` from the previous version. With ``keep_copies``, duplicates are
    sorted consecutively instead of being removed, which saves a shuffle. For ``profile``, see
    ``OrderedGroups.many``.
    """
    if profile is None:
        profile = versions.filter(isnotnull("change_id"))
    if keep_copies:
        ordered = OrderedGroups.many(
            versions, ["deal_id"], [*EDIT_ORDER, *columns], profile
        )
    else:
        ordered = OrderedGroups.many(
            versions.distinct(), ["deal_id"], EDIT_ORDER, profile
        )
    return ordered.with_running(before=previous_row(*EDIT_ORDER, *columns))


def get_completed_stage_intervals(
    versions: DataFrame, profile: DataFrame | None = None, keep_copies: bool = False
) -> DataFrame:
    """Return the continuous intervals deals spent in a stage, excluding those still open.

    Each interval is derived from the version that ends it (a delete or a transition to
    ``next_stage``) and the preceding rows, so no lookahead is needed. Duplicate versions never
    start or end an interval, so the options passed to ``with_previous_version`` only affect
    performance.
    """
    was_live = isnotnull("before") & is_live("before.op")
    continues_interval = (
        was_live & is_live() & col("stage").eqNullSafe(col("before.stage"))
    )
    starts_interval = is_live() & ~continues_interval
    value_columns = [name for name in versions.columns if name not in VERSION_COLUMNS]
    ordered = with_previous_version(
        versions, "op", *value_columns, profile=profile, keep_copies=keep_copies
    )
    with_intervals = ordered.with_running(
        spell_no=running_sum(starts_interval.cast("int"), include_current=False),
        valid_from=running_max(
            when(starts_interval, col("changed_at")), include_current=False
        ),
    )
    return with_intervals.rows.filter(was_live & ~continues_interval).select(
        "deal_id",
        col("spell_no").cast("int"),
        "valid_from",
        col("changed_at").alias("valid_to"),
        col("stage").alias("next_stage"),
        *[f"before.{name}" for name in value_columns],
    )


def deal_history(deals: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each deal's stage intervals, numbered from 1, with the last deal value in each.

    An interval is valid from the change that started it (null for the initial snapshot) to the
    stage transition or delete that ended it (null for the current interval).
    """
    snapshot = deals.select("deal_id", "stage", "deal_value")
    changed_ids = changes.select("deal_id").distinct()
    if not fits_broadcast(changed_ids):
        # AQE coalesces partitions by compressed size, so one task would sort millions of these
        # narrow rows. An explicit partition count on one side of a join applies to both sides.
        materialized_ids = materialize(changed_ids, "edited-deals")
        changed_ids = materialized_ids.repartition(
            shuffle_partitions(deals.sparkSession), "deal_id"
        ).hint("merge")
    end_sentinel = lit("99999-01-01").cast(TIMESTAMP)
    versions = [
        snapshot.join(changed_ids, "deal_id", "left_semi"),
        changes.select(*VERSION_COLUMNS, "stage", "deal_value"),
        changed_ids.withColumns({"changed_at": end_sentinel, "op": lit(DELETE)}),
    ]
    intervals = get_completed_stage_intervals(union_by_name(versions)).withColumn(
        "valid_to", nullif("valid_to", end_sentinel)
    )
    unchanged = snapshot.join(changed_ids, "deal_id", "left_anti").withColumn(
        "spell_no", lit(1)
    )
    return union_by_name([intervals, unchanged]).select(
        "deal_id", "spell_no", "stage", "valid_from", "valid_to", "deal_value"
    )


def stage_moves(
    changes: DataFrame, profile: DataFrame | None = None, keep_copies: bool = False
) -> DataFrame:
    """Return each stage transition, with the ``seconds`` spent in the previous stage.

    Expects changes that set a stage. For the options, see ``get_completed_stage_intervals``.
    """
    return get_completed_stage_intervals(
        changes.select(*VERSION_COLUMNS, "stage"), profile, keep_copies
    ).select(
        "deal_id",
        col("stage").alias("from_stage"),
        col("next_stage").alias("to_stage"),
        seconds_between("valid_from", "valid_to").alias("seconds"),
    )


def funnel_history(history: DataFrame) -> DataFrame:
    """Compute daily entries, exits and running deal counts per stage from ``deal_history``.

    A stage has a row for each day on which a deal entered or left it.
    """

    def build_event(timestamp_col: str, entered: int) -> Column:
        return struct(
            col(timestamp_col).cast("date").alias("day"),
            lit(entered).cast("bigint").alias("entered"),
            lit(1 - entered).cast("bigint").alias("exited"),
        )

    events = array(
        build_event("valid_from", 1),
        when(isnotnull("valid_to"), build_event("valid_to", 0)),
    )
    stage_window = Window.partitionBy("stage").orderBy(asc_nulls_first("day"))
    return (
        sum_by_key(history.select("stage", inline(events)), ["day", "stage"])
        .withColumn("deals", F.sum(col("entered") - col("exited")).over(stage_window))
        .filter(isnotnull("day"))
    )


def close_date_slippage(changes: DataFrame) -> DataFrame:
    """Return the count and net days of planned close date changes on open deals, per rep.

    Repeated slippage makes ``open_deal_outlook`` overly optimistic. A change counts only if the
    deal stayed open, and is attributed to the rep on the change record.
    """
    versions = changes.select(
        "deal_id",
        *EDIT_ORDER,
        "rep_id",
        when(is_live() & is_open(), col("close_date")).alias("planned"),
    )
    slippage_days = datediff("planned", "before.planned")
    return (
        with_previous_version(versions, "planned")
        .rows.filter(slippage_days != 0)
        .groupBy("rep_id")
        .agg(
            count_distinct("deal_id").alias("deals"),
            count_if(slippage_days > 0).alias("pushed_out"),
            count_if(slippage_days < 0).alias("pulled_in"),
            F.sum(slippage_days).alias("net_days"),
        )
    )


def run_deal_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish each deal's stage history as validity intervals."""
    history = deal_history(*read_tables(spark, source, DEALS, CHANGES, verify=True))
    return publish(history, output, "deal_history")


def run_funnel_history(spark: SparkSession, source: str) -> DataFrame:
    """Return daily changes in the number of deals per stage."""
    return funnel_history(deal_history(*read_tables(spark, source, DEALS, CHANGES)))


def run_close_date_slippage(spark: SparkSession, source: str) -> DataFrame:
    """Return planned close date slippage per rep."""
    return close_date_slippage(read_table(spark, source, CHANGES))
