"""Weekly revenue and win rate anomaly detection by region and program."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    datediff,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    median,
    month,
    regr_intercept,
    regr_slope,
    sequence,
    signum,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
)

from dealmill.functions.measures import outcome_aggregates, outcome_rollups
from dealmill.functions.periods import DEFAULT_AS_OF, week_start
from dealmill.functions.stages import is_closed
from dealmill.schema import CLIENTS, DEALS, PROGRAMS
from dealmill.sources.tables import read_tables

SERIES_KEYS = ("dimension", "segment")
TREND_HALF_WINDOW_WEEKS = 26
SEASON_PRIOR_WEEKS = 8
MAX_GAP_DAYS = 364
MAD_TO_SIGMA = 1.4826


def build_weekly_series(
    deals: DataFrame, clients: DataFrame, programs: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate weekly revenue, wins and closed deals per region and per program.

    Only weeks completed by ``as_of`` are included. Weeks with no closed deals are zero-filled so
    they can be flagged. Gaps of more than a year between deals (e.g. after a placeholder date) are
    treated as missing data and are not filled.
    """
    next_day = as_of + timedelta(days=1)
    end = next_day - timedelta(days=next_day.weekday())
    closed_deals = deals.filter(is_closed() & (col("close_date") < end))

    def aggregate_weekly(
        name: str, dim_df: DataFrame, join_key: str, segment_col: str
    ) -> DataFrame:
        return (
            closed_deals.groupBy(join_key, week_start("close_date").alias("week"))
            .agg(*outcome_aggregates())
            .join(dim_df.select(join_key, col(segment_col).alias("segment")), join_key)
            .groupBy(lit(name).alias("dimension"), "segment", "week")
            .agg(*outcome_rollups())
        )

    next_week = lead("week").over(Window.partitionBy(*SERIES_KEYS).orderBy("week"))
    is_long_gap = datediff(next_week, "week") > MAX_GAP_DAYS
    fill_until = when(is_long_gap, col("week")).otherwise(
        coalesce(next_week, lit(end)) - 7
    )
    has_deals = (col("week_start") == col("week")).cast("int")
    return (
        aggregate_weekly("region", clients, "client_id", "region")
        .unionByName(
            aggregate_weekly("program", programs, "program_id", "program_name")
        )
        .withColumn("until", fill_until)
        .withColumn(
            "week_start", explode(sequence("week", "until", lit(timedelta(weeks=1))))
        )
        .select(
            *SERIES_KEYS,
            "week_start",
            (col("revenue").cast("double") * has_deals).alias("revenue"),
            (col("won") * has_deals).alias("won"),
            ((col("won") + col("lost")) * has_deals).alias("closed"),
        )
    )


def revenue_anomalies(
    series: DataFrame, threshold: float = 3.0, min_deals: int = 3
) -> DataFrame:
    """Return weeks whose revenue or win rate has an absolute z-score of at least ``threshold``.

    ``series`` is the output of ``build_weekly_series``. The expected value is the trend over a
    centered one-year window, adjusted for monthly seasonality. Revenue is scored when that window
    averages at least ``min_deals`` wins per week, and win rate when the week has at least that many
    closed deals. Each series has one row per week, so window size is independent of deal volume.
    """
    return (
        series.transform(_score_revenue, min_deals)
        .transform(_score_win_rate, min_deals)
        .select(
            *SERIES_KEYS,
            "week_start",
            inline(array("revenue_verdict", "win_rate_verdict")),
        )
        .filter(F.abs("z_score") >= threshold)
        .withColumn("direction", when(col("z_score") > 0, "high").otherwise("low"))
    )


def _score_revenue(series: DataFrame, min_deals: int) -> DataFrame:
    """Compute MAD-based revenue z-scores, using a square root transform to stabilize variance."""
    day = unix_date("week_start")
    actual = col("revenue")
    expected = col("expected")
    intercept = regr_intercept(actual, day).over(_centered_year_window())
    slope = regr_slope(actual, day).over(_centered_year_window())
    has_min_wins = avg("won").over(_centered_year_window()) >= min_deals
    residual = signum(actual) * sqrt(F.abs(actual)) - sqrt(expected)
    robust_std = (
        median(F.abs("gap")).over(Window.partitionBy(*SERIES_KEYS)) * MAD_TO_SIGMA
    )
    z_score = try_divide("gap", greatest(robust_std, sqrt(expected) / 100))
    return (
        series.withColumns(
            {"trend": greatest(intercept + slope * day, lit(0.0)), "busy": has_min_wins}
        )
        .withColumn(
            "expected", col("trend") * _seasonal_factor("revenue", col("trend"))
        )
        .withColumn("gap", when(col("busy"), residual))
        .withColumn(
            "revenue_verdict", _build_score_struct("revenue", actual, expected, z_score)
        )
    )


def _score_win_rate(series: DataFrame, min_deals: int) -> DataFrame:
    """Compute z-scores for weekly win counts under a binomial model."""
    won = col("won")
    closed = col("closed")
    rate = col("rate")
    window = _centered_year_window()
    binomial_std = when(closed >= min_deals, sqrt(closed * rate * (1 - rate)))
    z_score = try_divide(won - closed * rate, binomial_std)
    score = _build_score_struct(
        "win_rate_pct", try_divide(won * 100, closed), rate * 100, z_score
    )
    return (
        series.withColumn(
            "rate", (F.sum(won).over(window) + 1) / (F.sum(closed).over(window) + 2)
        )
        .withColumn(
            "rate", least(rate * _seasonal_factor("won", rate * closed), lit(0.99))
        )
        .withColumn("win_rate_verdict", score)
    )


def _centered_year_window() -> WindowSpec:
    window = Window.partitionBy(*SERIES_KEYS).orderBy(unix_date("week_start"))
    return window.rangeBetween(
        -7 * TREND_HALF_WINDOW_WEEKS, 7 * TREND_HALF_WINDOW_WEEKS
    )


def _seasonal_factor(actual_col: str, trend: Column) -> Column:
    """Return the calendar month's actual-to-trend ratio, shrunk towards 1 for small samples."""
    month_window = Window.partitionBy(*SERIES_KEYS, month("week_start"))
    num_weeks = count("*").over(month_window)
    factor = try_divide(
        F.sum(actual_col).over(month_window), F.sum(trend).over(month_window)
    )
    return 1 + (coalesce(factor, lit(1.0)) - 1) * num_weeks / (
        num_weeks + SEASON_PRIOR_WEEKS
    )


def _build_score_struct(
    metric: str, actual: Column, expected: Column, z_score: Column
) -> Column:
    fields = {"actual": actual, "expected": expected, "z_score": z_score}
    rounded = [F.round(value, 2).alias(name) for name, value in fields.items()]
    return struct(lit(metric).alias("metric"), *rounded)


def run_revenue_anomalies(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_AS_OF,
    threshold: float = 3.0,
    min_deals: int = 3,
    deal_table: str = DEALS.name,
) -> DataFrame:
    """Detect weeks in which a region or program deviates from its trend and seasonality."""
    tables = read_tables(
        spark, source, replace(DEALS, name=deal_table), CLIENTS, PROGRAMS
    )
    return revenue_anomalies(build_weekly_series(*tables, as_of), threshold, min_deals)
