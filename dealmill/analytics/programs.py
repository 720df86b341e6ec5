"""Program analytics: cross-sell, price realization and sales cycle length."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    datediff,
    isnotnull,
    posexplode,
    sort_array,
    when,
    year,
)
from pyspark.sql.types import DecimalType

from dealmill.functions.ratios import percent, ratio
from dealmill.functions.stages import is_closed, is_won
from dealmill.operators.joins import lookup_join
from dealmill.operators.quantiles import with_cumulative_counts, quantile
from dealmill.schema import DEALS, PROGRAMS, RATE, TOTAL
from dealmill.sources.tables import read_tables


def count_program_co_occurrences(baskets: DataFrame) -> DataFrame:
    """Count clients per program and program pair from each client's sorted ``basket``.

    Basket and output sizes are bounded by the number of programs, regardless of deal volume.
    Identical baskets are aggregated before being exploded.
    """
    basket_count_on_first_pair = when((col("a") == 0) & (col("b") == 0), col("count"))
    co_occurrences = (
        baskets.groupBy("basket")
        .count()
        .select("*", posexplode("basket").alias("a", "program_a"))
        .select("*", posexplode("basket").alias("b", "program_b"))
        .groupBy("program_a", "program_b")
        .agg(
            F.sum("count").alias("clients_both"),
            F.sum(basket_count_on_first_pair).alias("all_owners"),
        )
    )
    # A program's client count is its diagonal entry in the co-occurrence matrix, which is the
    # maximum of its row and column.
    return (
        co_occurrences.withColumn(
            "all_owners", F.sum("all_owners").over(Window.partitionBy())
        )
        .withColumn(
            "clients_a", F.max("clients_both").over(Window.partitionBy("program_a"))
        )
        .withColumn(
            "clients_b", F.max("clients_both").over(Window.partitionBy("program_b"))
        )
    )


def program_cross_sell(deals: DataFrame, programs: DataFrame) -> DataFrame:
    """Return shared client count, attach rate and lift for each ordered pair of program names."""
    won_deals = deals.filter(is_won() & isnotnull("client_id"))
    baskets = (
        lookup_join(
            won_deals, programs.select("program_id", "program_name"), "program_id"
        )
        .groupBy("client_id")
        .agg(sort_array(collect_set("program_name")).alias("basket"))
    )
    lift_numerator = col("clients_both").cast("double") * col("all_owners")
    lift_denominator = col("clients_a").cast("double") * col("clients_b")
    return (
        count_program_co_occurrences(baskets)
        .filter(col("program_a") != col("program_b"))
        .select(
            *["program_a", "program_b", "clients_a", "clients_b", "clients_both"],
            percent("clients_both", "clients_a", RATE).alias("attach_pct"),
            (lift_numerator / lift_denominator).alias("lift"),
        )
    )


def price_realization(deals: DataFrame, programs: DataFrame) -> DataFrame:
    """Compare won revenue with list-price revenue for the same deals, per program and year."""
    won_deals_with_value = deals.filter(is_won() & isnotnull("deal_value"))
    is_below_list = (col("deal_value") < col("base_price")).cast("int")
    return (
        lookup_join(won_deals_with_value, programs.drop("category"), "program_id")
        .groupBy("program_id", year("close_date").alias("yr"), "program_name")
        .agg(
            count("*").alias("deals"),
            F.sum("deal_value").alias("revenue"),
            (count("*") * F.max("base_price")).cast(TOTAL).alias("list_revenue"),
            F.sum(is_below_list).alias("below_list"),
        )
        .withColumn("realization_pct", percent("revenue", "list_revenue"))
    )


def sales_cycle(deals: DataFrame, programs: DataFrame) -> DataFrame:
    """Return mean, exact median and 90th percentile days to close per program name and stage.

    Deals are pre-aggregated into a histogram of durations, whose size is bounded by the date range.
    """
    days_to_close = datediff("close_date", "created_at").alias("days")
    histogram = (
        lookup_join(
            deals.filter(is_closed() & (col("close_date") >= col("created_at"))),
            programs.select("program_id", "program_name"),
            "program_id",
        )
        .groupBy("program_name", "stage", days_to_close)
        .count()
    )
    total_days = F.sum(col("days") * col("count"))
    return (
        with_cumulative_counts(histogram, ["program_name", "stage"], "days")
        .groupBy("program_name", "stage")
        .agg(
            F.sum("count").alias("deals"),
            ratio(total_days, F.sum("count"), DecimalType(10, 1)).alias("mean_days"),
            quantile("days", 50).alias("median_days"),
            quantile("days", 90).alias("p90_days"),
        )
    )


def run_program_cross_sell(spark: SparkSession, source: str) -> DataFrame:
    """Return cross-sell metrics for programs bought by the same clients."""
    return program_cross_sell(*read_tables(spark, source, DEALS, PROGRAMS))


def run_price_realization(spark: SparkSession, source: str) -> DataFrame:
    """Compare won deal values with list prices."""
    return price_realization(*read_tables(spark, source, DEALS, PROGRAMS))


def run_sales_cycle(spark: SparkSession, source: str) -> DataFrame:
    """Return days-to-close statistics for each program."""
    return sales_cycle(*read_tables(spark, source, DEALS, PROGRAMS))
