"""Core sales KPIs: revenue by period, program, region and rep, stage funnel and new clients."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    lag,
    quarter,
    when,
)

from dealmill.functions.columns import ColumnOrName
from dealmill.functions.measures import mean, outcome_aggregates
from dealmill.functions.periods import DEFAULT_AS_OF, Period, month_key, month_start
from dealmill.functions.ratios import percent_change, percent, ratio, win_rate
from dealmill.functions.stages import is_closed, is_lost, is_won, stage_position
from dealmill.schema import CLIENTS, DEALS, PRECISE_MEAN, PROGRAMS, REPS, TOTAL
from dealmill.sources.tables import read_deals_closing_in, read_table, read_tables


def aggregate_wins(deals: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Aggregate won deals by ``keys``.

    Returns ``revenue`` (null if all deal values are null), the deal count (``deals``) and the
    count of non-null deal values (``valued``). Pre-aggregated input, such as the output of
    ``wins_by_program_and_month``, is also accepted and is rolled up to ``keys``.
    """
    if "valued" in deals.columns:
        return deals.groupBy(*keys).agg(
            F.sum("revenue").cast(TOTAL).alias("revenue"),
            F.sum("deals").alias("deals"),
            F.sum("valued").alias("valued"),
        )
    return (
        deals.filter(is_won())
        .groupBy(*keys)
        .agg(
            F.sum("deal_value").alias("revenue"),
            count("*").alias("deals"),
            count("deal_value").alias("valued"),
        )
    )


def wins_by_program_and_month(deals: DataFrame) -> DataFrame:
    """Pre-aggregate won deals by program and month for reuse in rollups by either key."""
    return aggregate_wins(
        deals, "program_id", month_start("close_date").alias("close_date")
    )


def wins_by_attribute(
    deals: DataFrame, dimension: DataFrame, join_key: str, *attributes: str
) -> DataFrame:
    """Aggregate won deals by dimension attributes, excluding null or unmatched join keys."""
    return aggregate_wins(
        aggregate_wins(deals, join_key).join(
            dimension.select(join_key, *attributes), join_key
        ),
        *attributes,
    )


def wins_by_month(deals: DataFrame, year: int | None = None) -> DataFrame:
    """Aggregate won deals by close month (``month_year``), optionally filtered to one year."""
    if year is not None:
        deals = deals.filter(Period.of(year).holds("close_date"))
    return aggregate_wins(deals, month_start("close_date").alias("month_year"))


def outcomes_by_month(
    deals: DataFrame, *keys: str, weight: str | None = None
) -> DataFrame:
    """Aggregate closed deal outcomes by close month and ``keys``, excluding null close dates."""
    return (
        deals.filter(is_closed() & isnotnull("close_date"))
        .groupBy(month_start("close_date").alias("month_year"), *keys)
        .agg(*outcome_aggregates(weight))
    )


def monthly_revenue(deals: DataFrame, year: int) -> DataFrame:
    """Return won revenue and deal count for each month of ``year`` with at least one win."""
    return (
        wins_by_month(deals, year)
        .select(
            month_key("month_year").alias("month"),
            col("revenue").alias("total_revenue"),
            col("deals").alias("deals_closed"),
        )
        .orderBy("month")
    )


def program_share(deals: DataFrame, programs: DataFrame) -> DataFrame:
    """Return all-time won revenue and share of the total per program name, highest first."""
    total_revenue = F.sum("revenue").over(Window.partitionBy())
    return (
        wins_by_attribute(deals, programs, "program_id", "program_name")
        .select(
            "program_name",
            "revenue",
            col("deals").alias("deal_count"),
            percent("revenue", total_revenue).alias("pct_share"),
        )
        .orderBy(desc("revenue"), "program_name")
    )


def top_regions(deals: DataFrame, clients: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` client (region, state) pairs by all-time won revenue."""
    return (
        wins_by_attribute(deals, clients, "client_id", "region", "state")
        .withColumn("avg_deal", ratio("revenue", "valued", PRECISE_MEAN))
        .drop("valued")
        .orderBy(desc("revenue"), "region", "state")
        .limit(n)
    )


def stage_funnel(deals: DataFrame, year: int) -> DataFrame:
    """Aggregate deals created in ``year`` by current stage. Unrecognised stages sort first."""
    return (
        deals.filter(Period.of(year).holds("created_at"))
        .groupBy("stage")
        .agg(
            count("*").alias("deal_count"),
            F.sum("deal_value").alias("stage_value"),
            mean("deal_value", PRECISE_MEAN).alias("avg_deal"),
        )
        .withColumn("stage_order", stage_position())
        .orderBy("stage_order", "stage")
    )


def rep_win_rate(deals: DataFrame, reps: DataFrame) -> DataFrame:
    """Return deal counts, win rate and won revenue per rep with deals, highest win rate first.

    Deals that were not won contribute 0, so revenue is null only if all of a rep's deals are won
    and have a null value.
    """
    rep_totals = deals.groupBy("rep_id").agg(
        count_if(is_won()).alias("won"),
        count_if(is_lost()).alias("lost"),
        count("*").alias("total"),
        F.sum(when(is_won(), col("deal_value")).otherwise(0)).alias("total_revenue"),
    )
    return (
        rep_totals.join(reps.select("rep_id", col("full_name").alias("rep")), "rep_id")
        .withColumn("win_rate_pct", win_rate())
        .select(
            "rep_id", "rep", "won", "lost", "total", "win_rate_pct", "total_revenue"
        )
        .orderBy(desc("win_rate_pct"), "rep_id")
    )


def mom_growth(deals: DataFrame) -> DataFrame:
    """Compute monthly growth in won revenue relative to the previous month with a win.

    Wins with a null close date are grouped under a null month, which sorts first. The
    unpartitioned window processes only one row per month.
    """
    return (
        wins_by_month(deals)
        .withColumn("prev_month_rev", lag("revenue").over(Window.orderBy("month_year")))
        .orderBy("month_year")
        .select(
            month_key("month_year").alias("month"),
            "revenue",
            "prev_month_rev",
            percent_change("revenue", "prev_month_rev").alias("mom_growth_pct"),
        )
    )


def kpi_summary(deals: DataFrame) -> DataFrame:
    """Return wins, revenue, mean deal size and exact distinct client count per calendar quarter."""
    return (
        deals.filter(is_won())
        .groupBy(F.year("close_date").alias("yr"), quarter("close_date").alias("qtr"))
        .agg(
            count("*").alias("deals_won"),
            F.sum("deal_value").alias("total_revenue"),
            mean("deal_value", PRECISE_MEAN).alias("avg_deal_size"),
            count_distinct("client_id").alias("unique_clients"),
        )
    )


def new_clients(clients: DataFrame) -> DataFrame:
    """Count clients by creation month. A null ``created_at`` is grouped under a null month."""
    return (
        clients.groupBy(month_start("created_at").alias("month_year"))
        .agg(count("*").alias("new_clients"))
        .select(month_key("month_year").alias("month"), "new_clients")
        .orderBy("month")
    )


def run_monthly_revenue(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return won revenue for each month of the reporting year."""
    return monthly_revenue(read_deals_closing_in(spark, source, as_of.year), as_of.year)


def run_program_share(spark: SparkSession, source: str) -> DataFrame:
    """Return each program's share of won revenue."""
    return program_share(*read_tables(spark, source, DEALS, PROGRAMS))


def run_top_regions(spark: SparkSession, source: str, n: int = 10) -> DataFrame:
    """Return the top client regions and states by revenue."""
    return top_regions(*read_tables(spark, source, DEALS, CLIENTS), n)


def run_stage_funnel(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the stage funnel for deals created in the reporting year."""
    return stage_funnel(read_table(spark, source, DEALS), as_of.year)


def run_rep_win_rate(spark: SparkSession, source: str) -> DataFrame:
    """Return win rate and revenue per rep."""
    return rep_win_rate(*read_tables(spark, source, DEALS, REPS))


def run_mom_growth(spark: SparkSession, source: str) -> DataFrame:
    """Return month-over-month revenue growth."""
    return mom_growth(read_table(spark, source, DEALS))


def run_new_clients(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of new clients per month."""
    return new_clients(read_table(spark, source, CLIENTS))
