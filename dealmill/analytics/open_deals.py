"""Open deal analytics: daily snapshots and expected revenue."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lead,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from dealmill.analytics.cards import targets_by_month
from dealmill.functions.measures import amount_or_zero, total
from dealmill.functions.periods import DEFAULT_AS_OF, month_key, month_start
from dealmill.functions.stages import is_closed, is_open, is_won
from dealmill.operators.rows import sum_by_key
from dealmill.schema import DEALS, TARGETS
from dealmill.sources.tables import read_table, read_tables


def open_deals_daily(deals: DataFrame, as_of: date) -> DataFrame:
    """Return the end-of-day count and value of open deals from the first deal through ``as_of``.

    A deal is open from its creation date through the day before it is won or lost. A closed deal
    whose close date is null or not after its creation date never counts as open. Totals are
    running sums of daily deltas, which avoids exploding each deal into one row per open day.
    """
    was_ever_open = is_open() | (col("close_date") > col("created_at"))
    intervals = (
        deals.filter(col("created_at") <= as_of)
        .groupBy(
            "created_at",
            when(is_closed() & was_ever_open, col("close_date")).alias("closed"),
        )
        .agg(
            count_if(was_ever_open).alias("deals"),
            total(when(was_ever_open, col("deal_value"))).alias("value"),
        )
    )

    def build_event(date_column: str, sign: int) -> Column:
        return struct(
            col(date_column).alias("day"),
            (col("deals") * sign).alias("deals"),
            amount_or_zero(col("value") * sign).alias("value"),
        )

    events = intervals.select(
        inline(array(build_event("created_at", 1), build_event("closed", -1)))
    )
    day_window = Window.orderBy("day")
    running_totals = sum_by_key(events.filter(col("day") <= as_of), ["day"]).select(
        "day",
        coalesce(lead("day").over(day_window) - 1, lit(as_of)).alias("until"),
        F.sum("deals").over(day_window).alias("open_deals"),
        amount_or_zero(F.sum("value").over(day_window)).alias("open_value"),
    )
    return running_totals.select(
        explode(sequence("day", "until")).alias("as_of"), "open_deals", "open_value"
    )


def open_deal_outlook(deals: DataFrame, targets: DataFrame, as_of: date) -> DataFrame:
    """Forecast revenue from open deals by planned close month and join the monthly targets.

    Deal values are weighted by their program's win rate. Deals planned to close on or before
    ``as_of`` are bucketed as ``overdue``, and those with a null close date as ``undated``.
    """
    planned_close_date = when(is_open(), col("close_date"))
    program_buckets = deals.groupBy(
        "program_id",
        (planned_close_date <= as_of).alias("is_overdue"),
        when(planned_close_date > as_of, month_start(planned_close_date)).alias(
            "month_year"
        ),
    ).agg(
        count_if(is_won()).alias("won"),
        count_if(is_closed()).alias("closed"),
        count_if(is_open()).alias("open_deals"),
        total(when(is_open(), col("deal_value"))).alias("open_value"),
    )
    program_window = Window.partitionBy("program_id")
    win_probability = try_divide(
        F.sum("won").over(program_window), F.sum("closed").over(program_window)
    )
    bucket = coalesce(
        month_key("month_year"), when(col("is_overdue"), "overdue").otherwise("undated")
    )
    return (
        program_buckets.withColumn("chance", coalesce(win_probability, lit(0.0)))
        .filter(col("open_deals") > 0)
        .groupBy("is_overdue", "month_year")
        .agg(
            F.sum("open_deals").alias("open_deals"),
            total("open_value").alias("open_value"),
            F.sum(col("open_value") * col("chance")).alias("expected_value"),
        )
        .join(targets_by_month(targets), "month_year", "left")
        .select(
            bucket.alias("bucket"),
            "open_deals",
            "open_value",
            "expected_value",
            "target",
        )
    )


def run_open_deals_daily(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the daily count and value of open deals."""
    return open_deals_daily(read_table(spark, source, DEALS), as_of)


def run_open_deal_outlook(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the expected revenue from open deals."""
    return open_deal_outlook(*read_tables(spark, source, DEALS, TARGETS), as_of)
