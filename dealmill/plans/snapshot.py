"""Build the monthly KPI snapshot in full, or refresh it in weekly batches from the change feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    isnotnull,
    lead,
    lit,
    struct,
    xxhash64,
    year,
)

from dealmill.analytics.kpis import outcomes_by_month
from dealmill.analytics.retention import (
    count_new_and_churned_clients,
    filter_churned_clients,
    filter_purchases,
)
from dealmill.functions.columns import any_of, lookup_value
from dealmill.functions.measures import OUTCOME_COLUMNS
from dealmill.functions.periods import month_start, week_start
from dealmill.functions.ratios import ratio
from dealmill.operators.changes import (
    EDIT_ORDER,
    VERSION_COLUMNS,
    apply_changes,
    corrections,
    latest_changes,
)
from dealmill.operators.joins import lookup_join, prefilter_by_batch_keys
from dealmill.operators.rows import sum_by_key, last_per_key, union_by_name
from dealmill.schema import AMOUNT, CHANGES, CLIENTS, DEALS, MONTHLY_KPIS
from dealmill.session import run_concurrently
from dealmill.sources.scratch import materialize
from dealmill.sources.store import Store, publish, upserts_of
from dealmill.sources.tables import read_tables

MONTH_VERSIONS = upserts_of(MONTHLY_KPIS.name)
COUNTED_CHANGES = "counted_changes"
DEAL_COLUMNS = ("client_id", "stage", "close_date", "deal_value")
MEASURES = (*OUTCOME_COLUMNS, "new_clients", "churned")
ALREADY_APPLIED_STEP = 0


def month_totals(deals: DataFrame, clients: DataFrame) -> DataFrame:
    """Aggregate the additive ``MEASURES`` by ``month_year``."""
    return sum_by_key(
        union_by_name(
            [outcomes_by_month(deals), count_new_and_churned_clients(clients, deals)]
        ),
        ["month_year"],
    )


def as_monthly_kpis(totals: DataFrame) -> DataFrame:
    """Convert ``month_totals`` output to the snapshot schema, dropping months with no activity."""
    return totals.filter(_has_activity()).select(*_kpi_columns())


def build_monthly_snapshot(deals: DataFrame, clients: DataFrame) -> DataFrame:
    """Return one KPI row for each month with a closed deal, a new client or a churned client."""
    return as_monthly_kpis(month_totals(deals, clients))


def refresh_snapshot(
    deals: DataFrame, clients: DataFrame, changes: DataFrame, store: Store
) -> DataFrame:
    """Incrementally refresh ``monthly_kpis`` from the change feed, with one commit per arrival week.

    ``deals`` is the base table from before the feed began. Each commit upserts only the months
    whose measures changed, stores the applied deal versions, and records the week's checksum.
    Later runs reprocess every week whose checksum differs, so late-arriving changes are always
    picked up. Only versions newer than those already applied have an effect.

    Deltas for all pending weeks are computed together.
    """
    deals = deals.select("deal_id", *DEAL_COLUMNS)
    if MONTH_VERSIONS not in store:
        with store.commit(weeks_applied={}) as draft:
            initial_totals = materialize(month_totals(deals, clients), "month-totals")
            draft.drop(COUNTED_CHANGES)
            draft.replace(MONTHLY_KPIS.name, as_monthly_kpis(initial_totals))
            draft.upsert(MONTHLY_KPIS.name, _build_month_upserts(initial_totals))

    week = week_start("received_at").cast("string")
    checksum = F.sum(xxhash64("change_id").cast("decimal(28,0)")).cast("string")
    week_checksums = map(tuple, changes.groupBy(week).agg(checksum).collect())
    pending_weeks = dict(
        sorted(set(week_checksums) - set(store.notes["weeks_applied"].items()))
    )
    if not pending_weeks:
        return store.read(MONTHLY_KPIS.name)

    step_by_week = {
        week_key: step
        for step, week_key in enumerate(pending_weeks, start=ALREADY_APPLIED_STEP + 1)
    }
    pending = changes.select(
        *VERSION_COLUMNS, *DEAL_COLUMNS, lookup_value(week, step_by_week).alias("step")
    )
    pending = last_per_key(
        pending.filter(isnotnull("step")), ["step", "deal_id"], EDIT_ORDER
    )
    pending = materialize(pending.sortWithinPartitions("step"), "pending-changes")
    applied = store.read_or_empty(COUNTED_CHANGES, pending.drop("step"))
    deltas = _effects(deals, clients, applied, pending)
    updated_totals = materialize(
        _compute_totals_per_step(_read_stored_totals(store), deltas), "rewritten-months"
    )
    for week_key, step in step_by_week.items():
        step_totals, step_changes = (
            df.filter(col("step") == step) for df in (updated_totals, pending)
        )
        weeks_applied = {
            **store.notes["weeks_applied"],
            week_key: pending_weeks[week_key],
        }
        with store.commit(weeks_applied=weeks_applied) as draft:
            append_changes = partial(
                draft.append, fold=latest_changes, cluster_by=["deal_id"]
            )
            writes = [
                partial(
                    draft.upsert, MONTHLY_KPIS.name, _build_month_upserts(step_totals)
                ),
                partial(append_changes, COUNTED_CHANGES, step_changes.drop("step")),
            ]
            run_concurrently(store.spark, writes)
    return store.read(MONTHLY_KPIS.name)


def _has_activity() -> Column:
    return greatest("won", "lost", "new_clients", "churned") > 0


def _kpi_columns() -> list[Column | str]:
    return [
        (year("month_year") * 100 + F.month("month_year"))
        .cast("bigint")
        .alias("kpi_id"),
        "month_year",
        col("revenue").alias("total_revenue"),
        "new_clients",
        "churned",
        col("won").alias("deals_won"),
        col("lost").alias("deals_lost"),
        ratio("revenue", "valued", AMOUNT).alias("avg_deal_size"),
    ]


def _build_month_upserts(totals: DataFrame) -> DataFrame:
    """Build monthly upsert rows, keeping ``valued`` so later refreshes can recompute the average."""
    return totals.select(*_kpi_columns(), "valued", (~_has_activity()).alias("deleted"))


def _read_stored_totals(store: Store) -> DataFrame:
    column_mapping = {
        "total_revenue": "revenue",
        "deals_won": "won",
        "deals_lost": "lost",
    }
    latest = last_per_key(store.read(MONTH_VERSIONS), ["month_year"], ["version"])
    return latest.withColumnsRenamed(column_mapping).select("month_year", *MEASURES)


def _effects(
    deals: DataFrame, clients: DataFrame, applied: DataFrame, pending: DataFrame
) -> DataFrame:
    """Compute the monthly measure deltas for each ``step`` of the pending changes."""
    existing_versions = prefilter_by_batch_keys(
        union_by_name([deals, applied]), pending, "deal_id"
    )
    signed_rows = materialize(
        corrections(existing_versions, pending, DEAL_COLUMNS), "corrections"
    )
    churn_deltas = _compute_churn_deltas(
        apply_changes(deals, applied), clients, signed_rows
    )
    combined = union_by_name(
        [outcomes_by_month(signed_rows, "step", weight="sign"), churn_deltas]
    )
    deltas = sum_by_key(
        combined.filter(col("step") > ALREADY_APPLIED_STEP), ["month_year", "step"]
    )
    return deltas.filter(
        any_of(col(name) != 0 for name in (*OUTCOME_COLUMNS, "churned"))
    )


def _compute_churn_deltas(
    deals: DataFrame, clients: DataFrame, signed_rows: DataFrame
) -> DataFrame:
    """Emit -1 for the old churn month and +1 for the new one when a client's last win changes.

    Only churned clients whose wins are affected are processed, using their monthly win counts.
    """
    month = month_start("close_date").alias("month_year")
    affected_clients = filter_churned_clients(clients).join(
        filter_purchases(signed_rows).select("client_id").distinct(),
        "client_id",
        "left_semi",
    )
    affected_clients = materialize(
        affected_clients.select("client_id", "created_at"), "touched-clients"
    )
    base_wins = filter_purchases(deals).withColumns(
        {"step": lit(ALREADY_APPLIED_STEP), "sign": lit(1)}
    )
    step_window = Window.partitionBy("client_id", "month_year").orderBy("step")
    running_wins = struct(
        "month_year",
        "step",
        lead("step").over(step_window).alias("until"),
        F.sum("wins").over(step_window).alias("wins"),
    )
    # The collected list is bounded: each client has at most one entry per month and weekly step.
    per_client = (
        union_by_name(
            [
                lookup_join(base_wins, affected_clients, "client_id", "left_semi"),
                filter_purchases(signed_rows),
            ]
        )
        .groupBy("client_id", month, "step")
        .agg(F.sum("sign").alias("wins"))
        .select("client_id", running_wins.alias("balance"))
        .groupBy("client_id")
        .agg(collect_list("balance").alias("balances"))
    )

    def build_delta(step: Column, sign: int) -> Column:
        def has_wins(entry: Column) -> Column:
            is_current = (entry.step <= step) & (
                entry.until.isNull() | (entry.until > step)
            )
            return is_current & (entry.wins > 0)

        last_win_month = array_max(F.filter("balances", has_wins).month_year)
        return struct(
            coalesce(last_win_month, month_start("created_at")).alias("month_year"),
            lit(sign).cast("bigint").alias("churned"),
        )

    return (
        per_client.join(affected_clients, "client_id")
        .withColumn("step", explode(array_distinct("balances.step")))
        .select(
            "step",
            inline(
                array(build_delta(col("step") - 1, -1), build_delta(col("step"), 1))
            ),
        )
        .filter(isnotnull("month_year"))
    )


def _compute_totals_per_step(stored_totals: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return each month's running totals after every step that affects it."""
    step_window = Window.partitionBy("month_year").orderBy(asc_nulls_first("step"))
    running_totals = [
        F.sum(name)
        .over(step_window)
        .cast(stored_totals.schema[name].dataType)
        .alias(name)
        for name in MEASURES
    ]
    return (
        union_by_name([stored_totals, deltas])
        .fillna(0, MEASURES)
        .select("month_year", *running_totals, "step")
        .filter(isnotnull("step"))
    )


def run_monthly_snapshot(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rebuild the monthly KPI table."""
    snapshot = build_monthly_snapshot(
        *read_tables(spark, source, DEALS, CLIENTS, verify=True)
    )
    return publish(snapshot, output, MONTHLY_KPIS.name)


def run_snapshot_refresh(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Refresh the monthly KPI table from the change feed, rewriting only affected months."""
    tables = read_tables(spark, source, DEALS, CLIENTS, CHANGES, verify=True)
    return refresh_snapshot(*tables, Store.at(spark, output, "snapshot"))
