"""Streaming metrics on deal changes: daily volume, stage transitions and lead conversion."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    explode,
    floor,
    isnotnull,
    lead,
    lit,
    struct,
    when,
)

from dealmill.analytics.history import stage_moves
from dealmill.functions.periods import seconds_between, week_start
from dealmill.functions.ratios import percent
from dealmill.functions.stages import is_won
from dealmill.operators.changes import EDIT_ORDER, INSERT, VERSION_COLUMNS, is_live
from dealmill.operators.joins import (
    lookup_join,
    filter_by_batch_keys,
    prefilter_by_batch_keys,
)
from dealmill.operators.rows import union_by_name
from dealmill.schema import TIMESTAMP, RATE
from dealmill.sources.scratch import cached
from dealmill.sources.store import Draft, Store
from dealmill.streaming.feeds import replay_changes
from dealmill.streaming.job import StreamingJob
from dealmill.streaming.ledgers import BALANCE, post, update_totals


class DailyActivity(StreamingJob):
    """Counts changes by change date and op, and writes late arrivals to ``late_changes``.

    Each change emits a key for its ``change_id`` and, if on time, one for its deal on that day.
    Keys are deduplicated against the ``sightings`` state table, which never expires, so the counts
    can be updated incrementally. The table is clustered by day, and a batch reads only its own days.
    """

    def __init__(self, store: Store, allowed_delay: timedelta = timedelta(hours=24)):
        super().__init__(store)
        self.allowed_delay = allowed_delay

    def apply(self, batch: DataFrame, draft: Draft) -> None:
        keys = ["change_date", "op"]
        metrics = ["on_time", "late", "deals"]
        is_late = col("received_at") > col("changed_at") + lit(self.allowed_delay)
        id_by_metric = create_map(
            *[when(is_late, "late").otherwise("on_time"), "change_id"],
            *[lit("deals"), when(~is_late, col("deal_id"))],
        )
        with cached(batch):
            change_date = col("changed_at").cast("date").alias("change_date")
            batch_ids = batch.select(
                change_date, "op", explode(id_by_metric).alias("counts_as", "id")
            )
            batch_ids = batch_ids.filter(isnotnull("id"))
            seen_ids = self.store.read_or_empty("sightings", batch_ids)
            seen_ids = prefilter_by_batch_keys(
                prefilter_by_batch_keys(seen_ids, batch_ids, "change_date"),
                batch_ids,
                "id",
            )
            new_ids = batch_ids.distinct().join(
                seen_ids, batch_ids.columns, "left_anti"
            )
            new_ids = draft.append(
                "sightings", new_ids, cluster_by=["change_date", "id"]
            )

            new_late_ids = new_ids.filter(col("counts_as") == "late").selectExpr(
                "id AS change_id"
            )
            late_changes = (
                batch.filter(is_late)
                .distinct()
                .join(new_late_ids, "change_id", "left_semi")
            )
            draft.append("late_changes", late_changes)
        counts = [
            count_if(col("counts_as") == metric).alias(metric) for metric in metrics
        ]
        update_totals(draft, "daily", new_ids.groupBy(*keys).agg(*counts), keys)

    def result(self) -> DataFrame:
        return self.store.read("daily")


class StageMoves(StreamingJob):
    """Tracks transition count, distinct deals and mean time in stage for each pair of stages.

    A late change can fall between changes already processed, so each affected deal's transitions
    are recomputed from ``stage_changes`` and the delta is appended to the ``deal_moves`` ledger.
    """

    PAIR = ("from_stage", "to_stage")

    def prepare(self, stream: DataFrame) -> DataFrame:
        stage_changes = stream.filter(is_live() & isnotnull("stage"))
        return stage_changes.select(*VERSION_COLUMNS, "stage")

    def apply(self, batch: DataFrame, draft: Draft) -> None:
        cluster_keys = ["deal_id", "change_id"]
        incoming = draft.append(
            "stage_changes", batch.distinct(), DataFrame.distinct, cluster_keys
        )
        affected_ids = incoming.select("deal_id").distinct()
        candidates = prefilter_by_batch_keys(
            draft.read("stage_changes"), incoming, "deal_id"
        )
        history = lookup_join(
            candidates, affected_ids, "deal_id", "left_semi", spread_by="change_id"
        )
        # The history has no deletes, and duplicates of a change occur only across batches.
        history = history.withColumn("op", lit(None).cast("string"))
        transitions = stage_moves(
            history, profile=candidates, keep_copies=True
        ).withColumns(
            {
                "seconds": col("seconds").cast("decimal(28,6)"),
                "moves": lit(1).cast("bigint"),
            }
        )
        ledger = self.store.read_or_empty("deal_moves", transitions)
        retractions = filter_by_batch_keys(ledger, incoming, "deal_id").withColumns(
            {"seconds": -col("seconds"), "moves": -col("moves"), BALANCE: col("moves")}
        )
        entries = union_by_name([transitions, retractions])
        net_entries = post(
            draft, "deal_moves", entries, ["deal_id", *self.PAIR], count="moves"
        )
        deltas = net_entries.drop("deal_id").withColumnRenamed("members", "deals")
        update_totals(draft, "moves", deltas, self.PAIR)

    def result(self) -> DataFrame:
        mean_hours = col("seconds").cast("double") / col("moves") / 3_600
        return self.store.read("moves").select(
            "from_stage", "to_stage", "moves", "deals", mean_hours.alias("mean_hours")
        )


class LeadConversion(StreamingJob):
    """Tracks the share of each week's new deals, per program, that were won within ``window``.

    A late insert can change a deal's start time, so earlier wins must be retained. Event time is
    split into buckets of length ``window``, and ``milestones`` stores a deal's first insert and its
    first and last win per bucket. A conversion window overlaps two consecutive buckets, so these
    values are enough to determine conversion, regardless of how many changes the deal has.
    """

    def __init__(self, store: Store, window: timedelta = timedelta(days=30)):
        super().__init__(store)
        self.window = window

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_insert = col("op") == INSERT
        is_win = is_live() & is_won()
        epoch_seconds = seconds_between(lit("1970-01-01").cast(TIMESTAMP), "changed_at")
        return stream.filter(is_insert | is_win).select(
            "deal_id",
            floor(epoch_seconds / int(self.window.total_seconds()))
            .cast("bigint")
            .alias("span"),
            when(is_insert, struct(*EDIT_ORDER, "program_id")).alias("start"),
            when(is_win, col("changed_at")).alias("first_win"),
            when(is_win, col("changed_at")).alias("last_win"),
        )

    def apply(self, batch: DataFrame, draft: Draft) -> None:
        merged = _merge_milestones(batch)
        incoming = draft.append(
            "milestones", merged, _merge_milestones, cluster_by=["deal_id"]
        )
        existing = filter_by_batch_keys(
            self.store.read_or_empty("milestones", incoming), incoming, "deal_id"
        )
        signed_milestones = [
            existing.withColumn("sign", explode(lit([-1, 1]))),
            incoming.withColumn("sign", lit(1)),
        ]
        deltas = self._signed_counts(
            _merge_milestones(union_by_name(signed_milestones), "sign")
        )
        update_totals(draft, "weekly", deltas, ["week_start", "program_id"])

    def result(self) -> DataFrame:
        weekly_totals = self.store.read("weekly")
        return weekly_totals.withColumn(
            "conversion_pct", percent("converted", "started", RATE)
        )

    def _signed_counts(self, milestones: DataFrame) -> DataFrame:
        deal_window = Window.partitionBy("deal_id", "sign").orderBy("span")
        started_at = col("start.changed_at")
        is_converted = (col("last_win") >= started_at) | (
            lead("first_win").over(deal_window) <= started_at + lit(self.window)
        )
        return (
            milestones.withColumns(
                {"converts": is_converted, "starts": count("start").over(deal_window)}
            )
            .filter(isnotnull("start") & (col("starts") == 1))
            .groupBy(week_start(started_at).alias("week_start"), "start.program_id")
            .agg(
                F.sum("sign").alias("started"),
                F.sum(when(col("converts"), col("sign"))).alias("converted"),
            )
        )


def _merge_milestones(milestones: DataFrame, *keys: str) -> DataFrame:
    return milestones.groupBy("deal_id", "span", *keys).agg(
        F.min("start").alias("start"),
        F.min("first_win").alias("first_win"),
        F.max("last_win").alias("last_win"),
    )


def run_stream_daily_activity(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count each day's inserts, updates and deletes from the change stream."""
    store = Store.at(spark, output, "daily-activity")
    return DailyActivity(store).drain(replay_changes(source, store))


def run_stream_stage_moves(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Track stage transitions from the change stream."""
    store = Store.at(spark, output, "stage-moves")
    return StageMoves(store).drain(replay_changes(source, store))


def run_stream_lead_conversion(
    spark: SparkSession, source: str, output: str | None = None, days: int = 30
) -> DataFrame:
    """Track how many of each week's new deals are won within ``days`` days."""
    store = Store.at(spark, output, "lead-conversion")
    return LeadConversion(store, timedelta(days=days)).drain(
        replay_changes(source, store)
    )
