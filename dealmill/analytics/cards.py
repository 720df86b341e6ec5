"""KPI cards: period totals, period-over-period changes, trends and target attainment."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    greatest,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    substring_index,
    when,
)

from dealmill.analytics.kpis import outcomes_by_month, wins_by_month
from dealmill.analytics.retention import filter_purchases
from dealmill.functions.columns import ColumnOrName, as_column
from dealmill.functions.measures import total
from dealmill.functions.periods import (
    DASHBOARD_PERIODS,
    DEFAULT_AS_OF,
    PERIODS,
    Period,
    explode_by_period,
    month_key,
    month_start,
    shift_months,
)
from dealmill.functions.ratios import percent, ratio, win_rate
from dealmill.operators.rows import sum_by_key, literal_rows, union_by_name
from dealmill.schema import AMOUNT, CLIENTS, DEALS, TARGETS, TOTAL
from dealmill.sources.tables import read_deals_closing_in, read_table, read_tables

WIN_RATE = "win_rate_pct"


def aggregate_by_period(
    deals: DataFrame,
    periods: Mapping[str, Period],
    clients: DataFrame | None = None,
    count_buyers: bool = False,
) -> DataFrame:
    """Aggregate deal outcomes per named ``period``, including empty ones. Periods may overlap.

    If ``clients`` is given, ``total_clients`` counts those created before the end of each period.
    """
    in_range = deals.filter(Period.covering(periods.values()).holds("close_date"))
    monthly_outcomes = outcomes_by_month(in_range)
    partials = [
        explode_by_period(monthly_outcomes, "month_year", periods).drop("month_year"),
        literal_rows(deals.sparkSession, [{"period": name} for name in periods]),
    ]
    if clients is not None:
        conditions = {
            name: col("created_at") < period.end for name, period in periods.items()
        }
        partials.append(_count_per_period(clients, conditions, "total_clients"))
    if count_buyers:
        # Distinct buyer counts are not additive across months, so flag each client per period.
        flags = [
            bool_or(period.holds("close_date")).alias(name)
            for name, period in periods.items()
        ]
        buyers = filter_purchases(in_range).groupBy("client_id").agg(*flags)
        partials.append(
            _count_per_period(
                buyers, {name: name for name in periods}, "buying_clients"
            )
        )
    return sum_by_key(union_by_name(partials), ["period"])


def _count_per_period(
    df: DataFrame, conditions: Mapping[str, ColumnOrName], output_col: str
) -> DataFrame:
    counts = [
        count_if(condition).alias(period) for period, condition in conditions.items()
    ]
    return df.agg(*counts).unpivot([], list(conditions), "period", output_col)


def card_ratios() -> list[Column]:
    """Return average won value and win rate columns from summed outcomes (null without data)."""
    return [
        ratio("revenue", "valued", AMOUNT).alias("avg_deal"),
        win_rate().alias(WIN_RATE),
    ]


def kpi_cards(
    deals: DataFrame,
    clients: DataFrame,
    year: int,
    periods: Sequence[str] = tuple(PERIODS),
) -> DataFrame:
    """Return revenue, client and buyer counts, average deal value and win rate per period."""
    named_periods = {name: Period.of(year, name) for name in periods}
    totals = aggregate_by_period(deals, named_periods, clients, count_buyers=True)
    return totals.select(
        "period", "revenue", "total_clients", "buying_clients", *card_ratios()
    )


def kpi_trends(
    deals: DataFrame, clients: DataFrame, as_of: date, points: int = 13
) -> DataFrame:
    """Return KPI sparkline data, with one row for each of the ``points`` months up to ``as_of``."""
    months = Period(shift_months(as_of, 1 - points), points).months
    totals = aggregate_by_period(
        deals, {f"{month:%Y-%m}": Period(month, 1) for month in months}, clients
    )
    return totals.select(
        col("period").alias("month"), "revenue", "total_clients", *card_ratios()
    ).orderBy("month")


def period_deltas(
    deals: DataFrame,
    clients: DataFrame,
    year: int,
    periods: Sequence[str] = DASHBOARD_PERIODS,
) -> DataFrame:
    """Compare each period's KPIs with those of the previous period of the same length."""
    one = lit(1)
    metrics = {
        "revenue": ("revenue", one),
        "total_clients": ("total_clients", one),
        "buying_clients": ("buying_clients", one),
        "avg_deal": ("revenue", "valued"),
        WIN_RATE: ("won", col("won") + col("lost")),
    }
    return _compare_with_previous_period(deals, clients, year, periods, metrics)


def yoy_summary(deals: DataFrame, year: int) -> DataFrame:
    """Compare the report's four headline KPIs year over year.

    To match the report, average deal value divides by all won deals and is 0 if there are none.
    """
    one = lit(1)
    metrics = {
        "revenue": ("revenue", one),
        "deals_closed": ("won", one),
        "avg_deal": ("revenue", greatest("won", one)),
        WIN_RATE: ("won", col("won") + col("lost")),
    }
    return _compare_with_previous_period(deals, None, year, ["FY"], metrics).drop(
        "period"
    )


def _compare_with_previous_period(
    deals: DataFrame,
    clients: DataFrame | None,
    year: int,
    periods: Sequence[str],
    metrics: Mapping[str, tuple[ColumnOrName, ColumnOrName]],
) -> DataFrame:
    """Compare each metric with its value in the previous period.

    Metrics are (numerator, denominator) pairs over the output of ``aggregate_by_period``. The delta
    is in percentage points for the win rate and in percent otherwise. It is computed by
    cross-multiplying the fractions, so rounding the displayed values doesn't affect it.
    """
    named_periods = {}
    for name in periods:
        named_periods[f"{name} current"] = Period.of(year, name)
        named_periods[f"{name} previous"] = Period.of(year, name).previous
    fractions = [
        struct(
            lit(metric).alias("metric"),
            struct(
                as_column(numerator).cast(TOTAL).alias("top"),
                as_column(denominator).cast("decimal(15,0)").alias("bottom"),
            ).alias("fraction"),
        )
        for metric, (numerator, denominator) in metrics.items()
    ]
    metric_pairs = (
        aggregate_by_period(
            deals, named_periods, clients, count_buyers="buying_clients" in metrics
        )
        .select(
            substring_index("period", " ", 1).alias("period"),
            col("period").endswith("current").alias("is_current"),
            inline(array(*fractions)),
        )
        .groupBy("period", "metric")
        .agg(
            max_by("fraction", "is_current").alias("now"),
            min_by("fraction", "is_current").alias("before"),
        )
    )
    current = col("now")
    previous = col("before")
    is_rate = col("metric") == WIN_RATE

    def to_display_value(fraction: Column) -> Column:
        rate = percent(fraction.top, fraction.bottom).cast(TOTAL)
        return when(is_rate, rate).otherwise(
            ratio(fraction.top, fraction.bottom, TOTAL)
        )

    delta_numerator = current.top * previous.bottom - previous.top * current.bottom
    delta_denominator = (
        when(is_rate, previous.bottom).otherwise(previous.top) * current.bottom
    )
    return metric_pairs.select(
        "period",
        "metric",
        to_display_value(current).alias("current_value"),
        to_display_value(previous).alias("previous_value"),
        percent(delta_numerator, delta_denominator).alias("delta"),
    )


def targets_by_month(targets: DataFrame) -> DataFrame:
    """Sum target revenue per ``month_year``, returning null where no amount is set."""
    return targets.groupBy(month_start("month_year").alias("month_year")).agg(
        F.sum("target_revenue").cast(TOTAL).alias("target")
    )


def revenue_vs_target(deals: DataFrame, targets: DataFrame, year: int) -> DataFrame:
    """Compare won and target revenue for each month of ``year`` that has a win or a target."""
    monthly_targets = targets_by_month(
        targets.filter(Period.of(year).holds("month_year"))
    )
    return (
        union_by_name([wins_by_month(deals, year), monthly_targets])
        .groupBy(month_key("month_year").alias("month"))
        .agg(total("revenue").alias("revenue"), F.max("target").alias("target"))
        .withColumns(
            {
                "variance": (col("revenue") - col("target")).cast(TOTAL),
                "attainment_pct": percent("revenue", "target"),
            }
        )
        .orderBy("month")
    )


def run_kpi_cards(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the dashboard's KPI cards for every period of the reporting year."""
    return kpi_cards(*read_tables(spark, source, DEALS, CLIENTS), as_of.year)


def run_kpi_trends(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF, points: int = 13
) -> DataFrame:
    """Return the monthly time series for the KPI sparklines."""
    return kpi_trends(*read_tables(spark, source, DEALS, CLIENTS), as_of, points)


def run_period_deltas(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the period-over-period change in each KPI."""
    return period_deltas(*read_tables(spark, source, DEALS, CLIENTS), as_of.year)


def run_yoy_summary(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the year-over-year change in each headline KPI."""
    return yoy_summary(read_table(spark, source, DEALS), as_of.year)


def run_revenue_vs_target(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare monthly revenue with targets for the reporting year."""
    deals = read_deals_closing_in(spark, source, as_of.year)
    return revenue_vs_target(deals, read_table(spark, source, TARGETS), as_of.year)
