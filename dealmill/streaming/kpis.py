"""Streaming aggregates over current deals. When a deal changes, its old values are retracted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dealmill.analytics.cards import targets_by_month
from dealmill.analytics.kpis import outcomes_by_month
from dealmill.functions.measures import amount_or_zero
from dealmill.functions.periods import DEFAULT_AS_OF, Period, month_key
from dealmill.functions.ratios import percent, win_rate
from dealmill.functions.stages import is_closed
from dealmill.operators.changes import VERSION_COLUMNS, corrections
from dealmill.operators.joins import prune_dimension, prefilter_by_batch_keys
from dealmill.operators.rows import sum_by_key, union_by_name
from dealmill.schema import CLIENTS, DEALS, TARGETS
from dealmill.session import run_concurrently
from dealmill.sources.scratch import materialize
from dealmill.sources.store import Draft, Store
from dealmill.sources.tables import read_table, read_tables
from dealmill.streaming.deals import DEAL_VERSIONS, upsert_versions
from dealmill.streaming.feeds import replay_changes
from dealmill.streaming.job import StreamingJob
from dealmill.streaming.ledgers import post, update_totals

OPENING_DEALS = "opening_deals"


class MonthlyKpis(StreamingJob):
    """Tracks wins, losses, revenue, distinct buyers and target attainment per close month.

    The ``client_months`` ledger stores each client's wins per month, which determines whether a
    correction changes the distinct buyer count.
    """

    COLUMNS = ("client_id", "stage", "close_date", "deal_value")

    def __init__(self, store: Store, deals: DataFrame, targets: DataFrame):
        super().__init__(store)
        self.deals = deals
        self.targets = targets

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*VERSION_COLUMNS, *self.COLUMNS)

    def open(self, draft: Draft) -> None:
        closed_deals = self.deals.filter(is_closed()).select("deal_id", *self.COLUMNS)
        run_concurrently(
            draft.spark,
            [
                lambda: draft.replace(
                    OPENING_DEALS, closed_deals, cluster_by=["deal_id"]
                ),
                lambda: self._book(closed_deals.withColumn("sign", lit(1)), draft),
            ],
        )

    def apply(self, batch: DataFrame, draft: Draft) -> None:
        incoming = upsert_versions(batch, draft)
        prior_versions = self.store.read_or_empty(DEAL_VERSIONS, incoming)
        existing = prefilter_by_batch_keys(
            union_by_name([self.store.read(OPENING_DEALS), prior_versions]),
            incoming,
            "deal_id",
        )
        self._book(
            corrections(existing, incoming.withColumn("step", lit(1)), self.COLUMNS),
            draft,
        )

    def result(self) -> DataFrame:
        monthly_totals = self.store.read("monthly")
        targets = targets_by_month(self.targets)
        return monthly_totals.join(targets, "month_year", "left").select(
            month_key("month_year").alias("month"),
            *["won", "lost", "revenue", "buying_clients"],
            win_rate().alias("win_rate_pct"),
            percent("revenue", "target").alias("attainment_pct"),
        )

    def _book(self, signed_deals: DataFrame, draft: Draft) -> None:
        entries = outcomes_by_month(signed_deals, "client_id", weight="sign").drop(
            "valued"
        )
        net_entries = post(
            draft, "client_months", entries, ["client_id", "month_year"], count="won"
        )
        deltas = net_entries.drop("client_id").withColumnRenamed(
            "members", "buying_clients"
        )
        update_totals(draft, "monthly", deltas, ["month_year"])


class RegionFunnel(StreamingJob):
    """Tracks deal count and value by client region and current stage, for one creation year."""

    COLUMNS = ("client_id", "stage", "created_at", "deal_value")

    def __init__(self, store: Store, clients: DataFrame, year: int):
        super().__init__(store)
        self.regions = clients.select("client_id", "region")
        self.year = Period.of(year)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*VERSION_COLUMNS, *self.COLUMNS)

    def apply(self, batch: DataFrame, draft: Draft) -> None:
        incoming = upsert_versions(batch, draft)
        existing = prefilter_by_batch_keys(
            self.store.read_or_empty(DEAL_VERSIONS, incoming), incoming, "deal_id"
        )
        deal_deltas = (
            corrections(existing, incoming.withColumn("step", lit(1)), self.COLUMNS)
            .filter(self.year.holds("created_at"))
            .select(
                "client_id",
                "stage",
                col("sign").cast("bigint").alias("deal_count"),
                amount_or_zero(col("deal_value") * col("sign")).alias("stage_value"),
            )
        )
        client_deltas = materialize(
            sum_by_key(deal_deltas, ["client_id", "stage"]), "funnel-changes"
        )
        regions = prune_dimension(self.regions, client_deltas, "client_id")
        region_deltas = client_deltas.join(regions, "client_id", "left").drop(
            "client_id"
        )
        update_totals(draft, "funnel", region_deltas, ["region", "stage"])

    def result(self) -> DataFrame:
        return self.store.read("funnel")


def run_stream_monthly_kpis(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Update monthly revenue, win rate and attainment from the change stream."""
    store = Store.at(spark, output, "live-kpis")
    job = MonthlyKpis(store, *read_tables(spark, source, DEALS, TARGETS, verify=True))
    return job.drain(replay_changes(source, store))


def run_stream_region_funnel(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    year: int = DEFAULT_AS_OF.year + 1,
) -> DataFrame:
    """Update the regional funnel of deals created in ``year`` from the change stream."""
    store = Store.at(spark, output, "live-funnel")
    job = RegionFunnel(store, read_table(spark, source, CLIENTS, verify=True), year)
    return job.drain(replay_changes(source, store))
