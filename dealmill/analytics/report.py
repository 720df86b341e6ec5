"""Datasets for the weekly sales report, with report-specific columns and sort order."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, greatest, lit
from pyspark.sql.types import DecimalType

from dealmill.analytics.kpis import (
    rep_win_rate,
    top_regions,
    wins_by_attribute,
    wins_by_month,
)
from dealmill.functions.labels import date_label, dollars, month_label
from dealmill.functions.measures import tally, total
from dealmill.functions.periods import DEFAULT_AS_OF
from dealmill.functions.ratios import ratio
from dealmill.schema import AMOUNT, CLIENTS, DEALS, PROGRAMS, REPS
from dealmill.sources.tables import read_deals_closing_in, read_tables


def report_monthly(deals: DataFrame, year: int) -> DataFrame:
    """Return monthly won revenue and wins for ``year`` in date order, labelled like ``Jan 2024``."""
    return (
        wins_by_month(deals, year)
        .orderBy("month_year")
        .select(month_label("month_year").alias("month"), "revenue", "deals")
    )


def report_programs(deals: DataFrame, programs: DataFrame) -> DataFrame:
    """Return all-time won revenue, wins and mean deal size in whole dollars per program name."""
    return (
        wins_by_attribute(deals, programs, "program_id", "program_name")
        .withColumn("avg_deal", ratio("revenue", "valued", DecimalType(12, 0)))
        .drop("valued")
        .orderBy(desc("revenue"), "program_name")
    )


def report_regions(deals: DataFrame, clients: DataFrame, n: int = 8) -> DataFrame:
    """Return the top ``n`` client (region, state) pairs by won revenue, with win counts."""
    return top_regions(deals, clients, n).drop("avg_deal")


def report_reps(deals: DataFrame, reps: DataFrame) -> DataFrame:
    """Return wins, won revenue and win rate per rep with deals, highest revenue first."""
    return (
        rep_win_rate(deals, reps)
        .withColumnsRenamed({"total_revenue": "revenue", "win_rate_pct": "win_rate"})
        .select("rep_id", "rep", "won", "revenue", "win_rate")
        .orderBy(desc("revenue"), "rep_id")
    )


def build_executive_summary(monthly_totals: DataFrame, as_of: date) -> DataFrame:
    """Aggregate ``report_monthly`` output into one row of totals and formatted labels.

    The mean's denominator includes won deals with a null value. All metrics are 0 if there are no
    won deals.
    """
    divisor = greatest("total_deals", lit(1))
    return monthly_totals.agg(
        total("revenue").alias("total_revenue"), tally("deals").alias("total_deals")
    ).withColumns(
        {
            "avg_deal": ratio("total_revenue", divisor, AMOUNT),
            "revenue_label": dollars("total_revenue"),
            "deals_label": col("total_deals").cast("string"),
            "avg_deal_label": dollars(col("total_revenue") / divisor),
            "date_label": date_label(lit(as_of)),
        }
    )


def executive_summary(deals: DataFrame, as_of: date) -> DataFrame:
    """Build the summary for the full calendar year of ``as_of``, including later close dates."""
    return build_executive_summary(report_monthly(deals, as_of.year), as_of)


def run_report_monthly(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the report's monthly revenue table."""
    return report_monthly(read_deals_closing_in(spark, source, as_of.year), as_of.year)


def run_report_programs(spark: SparkSession, source: str) -> DataFrame:
    """Return the report's program table."""
    return report_programs(*read_tables(spark, source, DEALS, PROGRAMS))


def run_report_regions(spark: SparkSession, source: str, n: int = 8) -> DataFrame:
    """Return the report's region table."""
    return report_regions(*read_tables(spark, source, DEALS, CLIENTS), n)


def run_report_reps(spark: SparkSession, source: str) -> DataFrame:
    """Return the report's rep table."""
    return report_reps(*read_tables(spark, source, DEALS, REPS))


def run_executive_summary(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the report's executive summary."""
    return executive_summary(read_deals_closing_in(spark, source, as_of.year), as_of)
