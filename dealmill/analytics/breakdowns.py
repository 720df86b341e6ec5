"""Revenue and deal breakdowns by market, program, stage and combinations of dimensions.

Functions that take ``within`` compute their breakdown separately for each value of those columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    get,
    grouping,
    grouping_id,
    isnotnull,
    lit,
    posexplode,
    row_number,
    when,
)
from pyspark.sql.types import DecimalType

from dealmill.analytics.kpis import aggregate_wins, wins_by_attribute
from dealmill.functions.labels import percent_label
from dealmill.functions.measures import outcome_aggregates, outcome_rollups, total
from dealmill.functions.periods import DEFAULT_AS_OF, Period
from dealmill.functions.ratios import percent, win_rate
from dealmill.functions.stages import FUNNEL, is_closed
from dealmill.operators.joins import lookup_join
from dealmill.operators.rows import top_n
from dealmill.schema import CLIENTS, DEALS, PROGRAMS, RATE, TOTAL
from dealmill.sources.store import publish
from dealmill.sources.tables import read_table, read_tables

OTHERS = "Others"


def top_markets_with_others(
    revenue: DataFrame, n: int = 5, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` ``market`` values by ``revenue``, plus an "Others" row for the rest.

    "Others" is the grand total minus the top markets, so the final ranking only needs ``n + 2``
    rows: the total, the top markets and one extra market to detect whether any others exist.
    """
    totals = revenue.groupingSets([[*within, "market"], within], *within, "market").agg(
        grouping("market").alias("is_total"), total("revenue").alias("revenue")
    )
    ranked = top_n(totals, n + 2, [desc("is_total"), desc("revenue"), "market"], within)
    position = col("position")
    amount = col("revenue")
    window = Window.partitionBy(*within)
    remainder = F.sum(when(position == 0, amount).when(position <= n, -amount)).over(
        window
    )
    return (
        ranked.withColumn("position", position - 1)
        .select(
            *within,
            "position",
            when(position <= n, col("market")).otherwise(OTHERS).alias("market"),
            when(position <= n, amount)
            .otherwise(remainder)
            .cast(TOTAL)
            .alias("revenue"),
            F.max(when(position == 1, amount)).over(window).alias("leader"),
        )
        .filter(position > 0)
        .withColumn("pct_of_leader", percent("revenue", "leader"))
        .drop("leader")
    )


def regions_with_others(
    deals: DataFrame, clients: DataFrame, n: int = 5, by: str = "region"
) -> DataFrame:
    """Return all-time won revenue for the top ``n`` values of a client column, plus "Others"."""
    markets = clients.select("client_id", col(by).alias("market"))
    per_client = aggregate_wins(deals, "client_id").join(markets, "client_id")
    return top_markets_with_others(per_client, n).orderBy("position")


def calculate_program_shares(
    per_program: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return the whole-percent ``revenue`` share and chart label for each ``program_name``."""
    total_revenue = F.sum("revenue").over(Window.partitionBy(*within))
    share = percent("revenue", total_revenue, DecimalType(26, 0)).cast("bigint")
    return per_program.select(
        *within, "program_name", share.alias("pct_share")
    ).withColumn("label", concat("program_name", lit(" "), percent_label("pct_share")))


def program_mix(deals: DataFrame, programs: DataFrame) -> DataFrame:
    """Return each program name's share of all-time won revenue, rounded once to whole percent."""
    return calculate_program_shares(
        wins_by_attribute(deals, programs, "program_id", "program_name")
    )


def count_funnel_steps(
    stage_counts: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Count the deals that reached each funnel step, given a ``count`` per current ``stage``.

    Only the current stage is stored, so a deal counts toward that step and all earlier ones. Lost
    deals and deals in unlisted stages count only as leads, because their progress is unknown.
    """
    lead_count = F.sum("count")
    later_counts = [
        F.sum(when(col("stage").isin(*FUNNEL[step:]), col("count")))
        for step in range(1, len(FUNNEL))
    ]
    counts = array(*[coalesce(count, lit(0)) for count in [lead_count, *later_counts]])
    step = col("step")
    return (
        stage_counts.groupBy(*within)
        .agg(counts.alias("counts"))
        .select(*within, "counts", posexplode("counts").alias("step", "reached"))
        .select(
            *within,
            (step + 1).alias("position"),
            lit(list(FUNNEL))[step].alias("stage"),
            "reached",
            percent("reached", get("counts", 0), RATE).alias("pct_of_leads"),
            percent("reached", get("counts", step - 1), RATE).alias("pct_of_previous"),
        )
    )


def funnel_conversion(deals: DataFrame, year: int) -> DataFrame:
    """Return the five ``count_funnel_steps`` rows for deals created in ``year``."""
    return count_funnel_steps(
        deals.filter(Period.of(year).holds("created_at")).groupBy("stage").count()
    )


def drill_down(
    deals: DataFrame, clients: DataFrame, levels: Sequence[str] = ("region", "state")
) -> DataFrame:
    """Return won revenue per client, with subtotals for each of ``levels`` and a grand total.

    ``depth`` is 0 for the grand total and distinguishes subtotals from groups with a null key.
    """
    hierarchy = [*levels, "client_id", "client_name"]
    depth = sum(1 - grouping(column) for column in [*levels, "client_id"])
    return (
        aggregate_wins(deals, "client_id")
        .join(clients.select(*hierarchy), "client_id")
        .groupingSets(
            [*[hierarchy[:i] for i in range(len(levels) + 1)], hierarchy], *hierarchy
        )
        .agg(
            depth.alias("depth"),
            total("revenue").alias("revenue"),
            F.sum("deals").alias("deals"),
        )
        .select("depth", *hierarchy, "revenue", "deals")
    )


def revenue_cube(
    deals: DataFrame, clients: DataFrame, programs: DataFrame
) -> DataFrame:
    """Build a cube of closed-deal metrics by year, program, region and industry.

    ``level_id`` is a bitmask of the rolled-up dimensions (8, 4, 2 and 1, respectively). Distinct
    buyer counts are made additive by flagging only each client's first row with a win per year,
    per program and overall. The 16 grouping sets can then be computed from pre-aggregated totals
    instead of deal- or client-level rows.
    """
    dimensions = ["yr", "program_name", "region", "industry"]
    program_names = programs.select("program_id", "program_name")
    client_outcomes = (
        lookup_join(deals.filter(is_closed()), program_names, "program_id", "left")
        .groupBy("client_id", F.year("close_date").alias("yr"), "program_name")
        .agg(*outcome_aggregates())
        .repartition("client_id")
        .join(clients.select("client_id", "region", "industry"), "client_id", "left")
        .withColumn("buys", (col("won") > 0) & isnotnull("client_id"))
    )

    def is_first_buyer_row(*partition_by: str, order_by: Sequence[str]) -> Column:
        window = Window.partitionBy("client_id", "buys", *partition_by).orderBy(
            *order_by
        )
        return col("buys") & (row_number().over(window) == 1)

    # Order must match the grouping id: no rollup, program rolled up, year rolled up, both.
    buyer_flags = {
        "in_cell": col("buys"),
        "in_year": is_first_buyer_row("yr", order_by=["program_name"]),
        "in_program": is_first_buyer_row("program_name", order_by=["yr"]),
        "in_all": is_first_buyer_row(order_by=["program_name", "yr"]),
    }
    buyers = array(*map(F.sum, buyer_flags))[
        grouping("yr") * 2 + grouping("program_name")
    ]
    return (
        client_outcomes.withColumns(buyer_flags)
        .groupBy(*dimensions)
        .agg(*outcome_rollups(), *[count_if(flag).alias(flag) for flag in buyer_flags])
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("level_id"),
            *outcome_rollups(),
            buyers.alias("buying_clients"),
        )
        .select("level_id", *dimensions, "won", "lost", "revenue", "buying_clients")
        .withColumn("win_rate_pct", win_rate())
    )


def run_regions_with_others(
    spark: SparkSession, source: str, n: int = 5, by: str = "region"
) -> DataFrame:
    """Return the dashboard's top markets, with the rest combined into one row."""
    return regions_with_others(*read_tables(spark, source, DEALS, CLIENTS), n, by)


def run_program_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the dashboard's revenue breakdown by program."""
    return program_mix(*read_tables(spark, source, DEALS, PROGRAMS))


def run_funnel_conversion(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return stage-to-stage conversion rates for deals created in the reporting year."""
    return funnel_conversion(read_table(spark, source, DEALS), as_of.year)


def run_drill_down(spark: SparkSession, source: str) -> DataFrame:
    """Return revenue subtotals by region, state and client."""
    return drill_down(*read_tables(spark, source, DEALS, CLIENTS))


def run_revenue_cube(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build and publish the revenue cube for BI tools."""
    cube = revenue_cube(
        *read_tables(spark, source, DEALS, CLIENTS, PROGRAMS, verify=True)
    )
    return publish(cube, output, "revenue_cube")
