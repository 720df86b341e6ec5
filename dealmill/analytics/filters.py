"""Dashboard period and segment filters that can be applied before any other query."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dealmill.functions.periods import DEFAULT_AS_OF, Period
from dealmill.operators.joins import lookup_join
from dealmill.schema import CLIENTS, DEALS, PROGRAMS
from dealmill.sources.tables import read_deals_closing_in, read_table, read_tables

ALL = "All"


def filter_period(
    deals: DataFrame, year: int, period: str, on: str = "close_date"
) -> DataFrame:
    """Filter deals to a quarter, half-year or full year (``FY``) using the date column ``on``."""
    return deals.filter(Period.of(year, period).holds(on))


def filter_segment(
    deals: DataFrame,
    programs: DataFrame,
    clients: DataFrame,
    program: str = ALL,
    industry: str = ALL,
) -> DataFrame:
    """Filter deals by program name and client industry. Pass ``All`` to skip either filter."""
    filtered_deals = deals
    if program != ALL:
        matching_ids = programs.filter(col("program_name") == program).select(
            "program_id"
        )
        filtered_deals = lookup_join(
            filtered_deals, matching_ids, "program_id", "left_semi"
        )
    if industry != ALL:
        matching_ids = clients.filter(col("industry") == industry).select("client_id")
        filtered_deals = lookup_join(
            filtered_deals, matching_ids, "client_id", "left_semi"
        )
    return filtered_deals.select(*deals.columns)


def run_filter_period(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_AS_OF,
    period: str = "H2",
    on: str = "close_date",
) -> DataFrame:
    """Return deals in the given period of the reporting year."""
    if on == "close_date":
        return filter_period(
            read_deals_closing_in(spark, source, as_of.year), as_of.year, period
        )
    return filter_period(read_table(spark, source, DEALS), as_of.year, period, on)


def run_filter_segment(
    spark: SparkSession,
    source: str,
    program: str = "Plumbline Audit",
    industry: str = "Packaging",
) -> DataFrame:
    """Return deals for the given program and client industry."""
    return filter_segment(
        *read_tables(spark, source, DEALS, PROGRAMS, CLIENTS), program, industry
    )
