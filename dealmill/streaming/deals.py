"""Streaming tables with one row per deal: current deal state and stalled-deal alerts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, lit

from dealmill.functions.periods import seconds_between
from dealmill.functions.stages import is_open
from dealmill.operators.changes import VERSION_COLUMNS, is_live, latest_changes
from dealmill.operators.joins import filter_by_batch_keys
from dealmill.operators.rows import union_by_name
from dealmill.plans.merge import merge_into, with_last_change
from dealmill.schema import DEALS, TIMESTAMP
from dealmill.sources.scratch import materialize
from dealmill.sources.store import Draft, Store, StoreSnapshot
from dealmill.sources.tables import read_table
from dealmill.streaming.feeds import replay_changes
from dealmill.streaming.job import StreamingJob

DEAL_VERSIONS = "deal_versions"


def upsert_versions(changes: DataFrame, draft: Draft) -> DataFrame:
    """Store and return the batch's latest change for each deal.

    Deletes are kept as tombstones, so a late-arriving older change cannot restore a deleted deal.
    """
    return draft.append(
        DEAL_VERSIONS, latest_changes(changes), latest_changes, ["deal_id"]
    )


class DealUpsert(StreamingJob):
    """Keeps the ``deals`` table up to date by merging each batch into it."""

    def __init__(self, store: Store, deals: DataFrame):
        super().__init__(store)
        self.deals = deals

    def open(self, draft: Draft) -> None:
        if DEALS.name not in draft:
            draft.replace(DEALS.name, self.deals)

    def apply(self, batch: DataFrame, draft: Draft) -> None:
        merge_into(draft, batch)

    def result(self) -> DataFrame:
        return with_last_change(self.store)


class StalledDeals(StreamingJob):
    """Maintains alerts for open deals that have not changed for longer than ``idle_threshold``.

    Idle time is measured against the latest event time seen, not the wall clock. Each batch
    re-evaluates the deals it changes and those that became overdue as event time advanced, then
    upserts or deletes their ``alerts``. Newly overdue deals are looked up in ``open_edits``, which
    is clustered by day.
    """

    def __init__(self, store: Store, idle_threshold: timedelta = timedelta(days=14)):
        super().__init__(store)
        self.patience = idle_threshold

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*VERSION_COLUMNS, "rep_id", "stage", "deal_value")

    def apply(self, batch: DataFrame, draft: Draft) -> None:
        incoming = upsert_versions(batch, draft)
        max_event_time = greatest(F.max("changed_at"), _event_time_clock(self.store))
        draft.notes["clock"] = incoming.agg(max_event_time.cast("string")).first()[0]

        is_open_deal = is_live() & is_open()
        is_overdue = self._is_overdue(draft)
        change_date = col("changed_at").cast("date").alias("day")
        open_changes = incoming.filter(is_open_deal).select(
            *VERSION_COLUMNS, change_date
        )
        draft.append(
            "open_edits", open_changes, latest_changes, cluster_by=["day", "deal_id"]
        )
        cutoff_dates = [
            self._deadline(snapshot).cast("date") for snapshot in (self.store, draft)
        ]
        newly_overdue = self.store.read_or_empty("open_edits", open_changes).filter(
            col("day").between(*cutoff_dates)
            & is_overdue
            & ~self._is_overdue(self.store)
        )

        affected_ids = materialize(
            union_by_name([incoming, newly_overdue]).select("deal_id"), "to-review"
        )
        alert_updates = latest_changes(
            filter_by_batch_keys(draft.read(DEAL_VERSIONS), affected_ids, "deal_id")
        ).select(
            "deal_id",
            col("change_id").alias("last_change_id"),
            *["rep_id", "stage", "deal_value", "changed_at"],
            (~(is_open_deal & is_overdue)).alias("deleted"),
        )
        draft.upsert("alerts", alert_updates)

    def result(self) -> DataFrame:
        idle_days = floor(
            seconds_between("changed_at", _event_time_clock(self.store)) / 86_400
        ).cast("int")
        return (
            self.store.read("alerts")
            .withColumn("idle_days", idle_days)
            .drop("changed_at")
        )

    def _deadline(self, snapshot: StoreSnapshot) -> Column:
        return _event_time_clock(snapshot) - lit(self.patience)

    def _is_overdue(self, snapshot: StoreSnapshot) -> Column:
        return col("changed_at") < self._deadline(snapshot)


def _event_time_clock(snapshot: StoreSnapshot) -> Column:
    return lit(snapshot.notes.get("clock")).cast(TIMESTAMP)


def run_stream_deal_upsert(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge the change stream into the deals table."""
    store = Store.at(spark, output, "live-deals")
    job = DealUpsert(store, read_table(spark, source, DEALS, verify=True))
    return job.drain(replay_changes(source, store))


def run_stream_stalled_deals(
    spark: SparkSession, source: str, output: str | None = None, days: int = 14
) -> DataFrame:
    """Track open deals that have not changed for more than ``days`` days."""
    store = Store.at(spark, output, "stalled-deals")
    return StalledDeals(store, timedelta(days=days)).drain(
        replay_changes(source, store)
    )
