"""Client lifetime metrics, rankings and revenue concentration."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
)

from dealmill.analytics.kpis import aggregate_wins
from dealmill.functions.measures import (
    amount_or_zero,
    outcome_aggregates,
    outcome_rollups,
)
from dealmill.functions.periods import DEFAULT_AS_OF, Period
from dealmill.functions.ratios import percent
from dealmill.functions.stages import is_open, is_won
from dealmill.operators.joins import lookup_join
from dealmill.operators.ordered import OrderedGroups, position, running_sum
from dealmill.operators.rows import top_n
from dealmill.schema import CLIENTS, DEALS, PROGRAMS, RATE
from dealmill.session import shuffle_partitions
from dealmill.sources.tables import read_table, read_tables


def client_profile(
    clients: DataFrame, deals: DataFrame, programs: DataFrame
) -> DataFrame:
    """Return a lifetime summary for each client, including clients without deals.

    ``last_rep_id`` is the rep on the latest dated win (highest deal id on a tie). ``top_program``
    is the non-null program name with the most won revenue (first in sort order on a tie).
    """
    win_date = when(is_won(), col("close_date"))
    dated_win = when(win_date.isNotNull(), struct("close_date", "deal_id", "rep_id"))
    per_program = (
        lookup_join(
            deals, programs.select("program_id", "program_name"), "program_id", "left"
        )
        .groupBy("client_id", "program_name")
        .agg(
            *outcome_aggregates(),
            count_if(is_open()).alias("open_deals"),
            F.min(win_date).alias("first_win"),
            F.max(dated_win).alias("latest"),
        )
    )
    has_win = (col("won") > 0) & isnotnull("program_name")
    program_sort_key = when(has_win, struct(-col("revenue"), "program_name"))
    per_client = per_program.groupBy("client_id").agg(
        *outcome_rollups(),
        F.sum("open_deals").alias("open_deals"),
        F.min("first_win").alias("first_win"),
        F.max("latest").alias("latest"),
        F.min(program_sort_key).alias("best"),
    )
    return clients.join(per_client, "client_id", "left").select(
        "client_id",
        "client_name",
        *[
            coalesce(count, lit(0)).alias(count)
            for count in ("won", "lost", "open_deals")
        ],
        amount_or_zero("revenue").alias("revenue"),
        "first_win",
        col("latest.close_date").alias("last_win"),
        col("latest.rep_id").alias("last_rep_id"),
        col("best.program_name").alias("top_program"),
    )


def top_clients_by_region(
    deals: DataFrame, clients: DataFrame, year: int, n: int = 5
) -> DataFrame:
    """Return each region's top ``n`` clients by revenue in ``year``, with their regional share.

    Ranking runs in two phases to limit skew. Clients are first ranked within salted buckets. Only
    each bucket's top ``n`` rows, which carry the bucket subtotal, are then ranked per region.
    """
    order_by = [desc("revenue"), "client_id"]
    salt = pmod(F.hash("client_id"), lit(shuffle_partitions(deals.sparkSession)))
    salted_clients = (
        aggregate_wins(deals.filter(Period.of(year).holds("close_date")), "client_id")
        .join(clients.select("client_id", "client_name", "region"), "client_id")
        .withColumns({"revenue": amount_or_zero("revenue"), "heat": salt})
        .withColumn(
            "heat_revenue", F.sum("revenue").over(Window.partitionBy("region", "heat"))
        )
    )
    first_row_subtotal = when(col("position") == 1, col("heat_revenue"))
    candidates = (
        top_n(salted_clients, n, order_by, ["region", "heat"])
        .withColumn(
            "region_revenue",
            F.sum(first_row_subtotal).over(Window.partitionBy("region")),
        )
        .drop("position")
    )
    return top_n(candidates, n, order_by, ["region"]).select(
        "region",
        "position",
        "client_id",
        "client_name",
        "revenue",
        "deals",
        percent("revenue", "region_revenue").alias("region_share_pct"),
    )


def revenue_concentration(deals: DataFrame) -> DataFrame:
    """Rank clients with positive won revenue in descending order and add cumulative shares."""
    paying_clients = aggregate_wins(
        deals.filter(isnotnull("client_id")), "client_id"
    ).filter(col("revenue") > 0)
    ranked = OrderedGroups.few(
        paying_clients.select("client_id", "revenue"),
        [],
        [desc("revenue"), "client_id"],
    )
    total_revenue = ranked.rows.agg(F.sum("revenue")).scalar()
    return (
        ranked.with_running(position=position(), cumulative=running_sum("revenue"))
        .rows.withColumn("all_revenue", total_revenue)
        .select(
            "client_id",
            "position",
            "revenue",
            amount_or_zero("cumulative").alias("cumulative_revenue"),
            percent("cumulative", "all_revenue", RATE).alias("cumulative_pct"),
        )
    )


def run_client_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return a lifetime summary for each client."""
    return client_profile(*read_tables(spark, source, CLIENTS, DEALS, PROGRAMS))


def run_top_clients_by_region(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF, n: int = 5
) -> DataFrame:
    """Return each region's top clients by revenue for the reporting year."""
    return top_clients_by_region(
        *read_tables(spark, source, DEALS, CLIENTS), as_of.year, n
    )


def run_revenue_concentration(spark: SparkSession, source: str) -> DataFrame:
    """Return clients ranked by revenue, with cumulative shares."""
    return revenue_concentration(read_table(spark, source, DEALS))
