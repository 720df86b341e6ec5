"""Sales rep analytics: rankings, scorecards and account teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    grouping,
    isnotnull,
    lit,
    quarter,
    year,
)

from dealmill.analytics.kpis import aggregate_wins
from dealmill.functions.measures import (
    amount_or_zero,
    outcome_aggregates,
    tally,
    total,
    won_value,
)
from dealmill.functions.ratios import percent_change, win_rate
from dealmill.functions.stages import is_closed
from dealmill.operators.components import with_component_totals
from dealmill.operators.joins import lookup_join
from dealmill.operators.ordered import OrderedGroups, running_sum
from dealmill.schema import CLIENTS, DEALS, REPS
from dealmill.sources.scratch import materialize
from dealmill.sources.tables import read_tables


def rep_ranking(deals: DataFrame, reps: DataFrame) -> DataFrame:
    """Rank reps with deals by won revenue, overall and within their region. Ties share a rank.

    Ranks are computed from counts per distinct revenue, so the many reps tied at 0 collapse into
    a single row.
    """
    rep_revenue = materialize(
        deals.groupBy("rep_id")
        .agg(total(won_value()).alias("revenue"))
        .join(reps.select("rep_id", col("full_name").alias("rep"), "region"), "rep_id"),
        "rep-revenue",
    )
    revenue_counts = rep_revenue.groupingSets(
        [["revenue"], ["region", "revenue"]], "region", "revenue"
    ).agg((grouping("region") == 1).alias("overall"), count("*").alias("reps"))
    ranks = (
        OrderedGroups.few(revenue_counts, ["overall", "region"], [desc("revenue")])
        .with_running(ahead=running_sum("reps", include_current=False))
        .rows.withColumn("rank", coalesce("ahead", lit(0)) + 1)
    )
    overall_ranks = ranks.filter("overall").select(
        "revenue", col("rank").alias("revenue_rank")
    )
    regional_ranks = ranks.filter(~col("overall")).select(
        "region", "revenue", col("rank").alias("region_rank")
    )
    join_options = {"spread_by": "rep_id", "nulls_equal": True, "profile": rep_revenue}
    ranked_reps = lookup_join(rep_revenue, overall_ranks, "revenue", **join_options)
    ranked_reps = lookup_join(
        ranked_reps, regional_ranks, ["region", "revenue"], **join_options
    )
    return ranked_reps.select(
        "rep_id", "rep", "region", "revenue", "revenue_rank", "region_rank"
    )


def rep_scorecard(deals: DataFrame, reps: DataFrame) -> DataFrame:
    """Return quarterly results per rep with YTD revenue, QoQ growth and the regional win rate."""
    quarterly_outcomes = materialize(
        deals.filter(is_closed() & isnotnull("close_date"))
        .groupBy(
            "rep_id", year("close_date").alias("yr"), quarter("close_date").alias("qtr")
        )
        .agg(*outcome_aggregates())
        .join(reps.select("rep_id", "region"), "rep_id"),
        "rep-quarters",
    )
    region_quarter_keys = ["region", "yr", "qtr"]
    regional_win_rates = quarterly_outcomes.groupBy(*region_quarter_keys).agg(
        win_rate(F.sum("won"), F.sum("lost")).alias("region_win_rate_pct")
    )
    ytd_window = Window.partitionBy("rep_id", "yr").orderBy("qtr")
    previous_quarter_window = (
        Window.partitionBy("rep_id")
        .orderBy(col("yr") * 4 + col("qtr"))
        .rangeBetween(-1, -1)
    )
    return (
        lookup_join(
            quarterly_outcomes,
            regional_win_rates,
            region_quarter_keys,
            spread_by="rep_id",
            nulls_equal=True,
        )
        .withColumn("previous", F.max("revenue").over(previous_quarter_window))
        .select(
            *["rep_id", "yr", "qtr", "won", "lost", "revenue"],
            amount_or_zero(F.sum("revenue").over(ytd_window)).alias("ytd_revenue"),
            win_rate().alias("win_rate_pct"),
            "region_win_rate_pct",
            percent_change("revenue", "previous").alias("growth_pct"),
        )
    )


def account_teams(deals: DataFrame, clients: DataFrame, reps: DataFrame) -> DataFrame:
    """Group reps into connected components, linking reps who won deals with the same client.

    Each of a client's reps is linked only to that client's lowest ``rep_id``. This yields the same
    components as linking all pairs, with just one edge per client and rep.
    """
    client_reps = aggregate_wins(deals, "client_id", "rep_id").select(
        "client_id", "rep_id", "revenue"
    )
    for dimension, join_key, salt_column in (
        (reps, "rep_id", "client_id"),
        (clients, "client_id", "rep_id"),
    ):
        client_reps = lookup_join(
            client_reps,
            dimension.select(join_key),
            join_key,
            "left_semi",
            spread_by=salt_column,
            profile=deals,
        )
    client_reps = materialize(client_reps, "client-reps")

    accounts = client_reps.groupBy("client_id").agg(
        F.min("rep_id").alias("lead_rep"), total("revenue").alias("revenue")
    )
    edges = lookup_join(
        client_reps, accounts.drop("revenue"), "client_id", spread_by="rep_id"
    )
    lead_rep_totals = accounts.groupBy(col("lead_rep").alias("rep_id")).agg(
        count("*").alias("clients"), total("revenue").alias("revenue")
    )
    return with_component_totals(
        reps.select("rep_id").join(lead_rep_totals, "rep_id", "left"),
        "rep_id",
        edges.select(col("rep_id").alias("a"), col("lead_rep").alias("b")),
        [
            F.min("rep_id").alias("team_id"),
            count("*").alias("team_reps"),
            tally("clients").alias("team_clients"),
            total("revenue").alias("team_revenue"),
        ],
    )


def run_rep_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Return reps ranked by revenue."""
    return rep_ranking(*read_tables(spark, source, DEALS, REPS))


def run_rep_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Return a quarterly scorecard for each rep."""
    return rep_scorecard(*read_tables(spark, source, DEALS, REPS))


def run_account_teams(spark: SparkSession, source: str) -> DataFrame:
    """Return groups of reps who share clients, for territory planning."""
    return account_teams(*read_tables(spark, source, DEALS, CLIENTS, REPS))
