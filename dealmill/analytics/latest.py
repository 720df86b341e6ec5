"""Latest-deal queries for the report and the dashboard."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from dealmill.functions.stages import deal_status
from dealmill.operators.joins import lookup_join, with_dimension_names
from dealmill.operators.rows import top_n
from dealmill.operators.skew import fits_broadcast
from dealmill.schema import CLIENTS, DEALS, PROGRAMS
from dealmill.sources.scratch import materialize
from dealmill.sources.tables import StarSchema, read_star, read_tables

CANDIDATE_LIMIT_FACTOR = 50


def newest_first() -> list[Column]:
    return [desc("close_date"), desc("deal_id")]


def recent_deals(
    deals: DataFrame, clients: DataFrame, programs: DataFrame, n: int = 20
) -> DataFrame:
    """Return the latest ``n`` deals by close date that have a matching client and program.

    Deals in any stage are included.
    """

    def join_dimensions(df: DataFrame) -> DataFrame:
        program_lookup = programs.select(
            "program_id", col("program_name").alias("program")
        )
        client_lookup = clients.select("client_id", "client_name", "region")
        return lookup_join(
            lookup_join(df, program_lookup, "program_id"),
            client_lookup,
            "client_id",
            profile=df,
        ).select(
            "deal_id",
            "client_name",
            "program",
            "region",
            "deal_value",
            "close_date",
            "stage",
        )

    return _get_latest_deals(deals, join_dimensions, n, [clients, programs])


def deal_feed(star: StarSchema, n: int = 10) -> DataFrame:
    """Return the latest ``n`` deals with a matching client, program and rep, plus their status."""

    def join_dimensions(df: DataFrame) -> DataFrame:
        return (
            with_dimension_names(star._replace(deals=df))
            .filter("all_known")
            .select(*feed_columns())
        )

    return _get_latest_deals(
        star.deals, join_dimensions, n, [star.clients, star.programs, star.reps]
    )


def feed_columns() -> list[Column | str]:
    return [
        "deal_id",
        col("client_name").alias("client"),
        "program",
        "region",
        "deal_value",
        "close_date",
        deal_status().alias("status"),
        "rep",
    ]


def _get_latest_deals(
    deals: DataFrame,
    join_dimensions: Callable[[DataFrame], DataFrame],
    n: int,
    dimensions: Sequence[DataFrame],
) -> DataFrame:
    """Return the latest ``n`` deals remaining after the inner joins in ``join_dimensions``.

    If a dimension is too large to broadcast, the join would shuffle every deal to return only a
    few rows. In that case, join a limited set of the latest deals first, and fall back to joining
    all deals if fewer than ``n`` of them match.
    """
    if not all(fits_broadcast(dimension) for dimension in dimensions):
        candidates = deals.orderBy(*newest_first()).limit(n * CANDIDATE_LIMIT_FACTOR)
        matched_deals = materialize(
            join_dimensions(materialize(candidates.drop("notes"), "shortlist")),
            "latest",
        )
        if matched_deals.count() >= n:
            return top_n(matched_deals, n, newest_first())
    return top_n(join_dimensions(deals), n, newest_first())


def run_recent_deals(spark: SparkSession, source: str, n: int = 20) -> DataFrame:
    """Return the latest deals for the report."""
    return recent_deals(*read_tables(spark, source, DEALS, CLIENTS, PROGRAMS), n)


def run_deal_feed(spark: SparkSession, source: str, n: int = 10) -> DataFrame:
    """Return the latest deals for the dashboard, including rep and status."""
    return deal_feed(read_star(spark, source), n)
