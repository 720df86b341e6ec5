"""Client acquisition, retention, repeat purchase and churn analytics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    greatest,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    months_between,
    struct,
    when,
)

from dealmill.analytics.kpis import aggregate_wins
from dealmill.functions.measures import amount_or_zero, total
from dealmill.functions.periods import DEFAULT_AS_OF, Period, month_key, month_start
from dealmill.functions.ratios import percent
from dealmill.functions.stages import is_won
from dealmill.operators.ordered import OrderedGroups, position, running_max, running_sum
from dealmill.operators.rows import sum_by_key, union_by_name
from dealmill.schema import CLIENTS, DEALS, RATE
from dealmill.sources.tables import read_table, read_tables


def filter_purchases(deals: DataFrame) -> DataFrame:
    """Return won deals with a non-null client ID and close date."""
    return deals.filter(is_won() & isnotnull("client_id") & isnotnull("close_date"))


def filter_churned_clients(clients: DataFrame) -> DataFrame:
    """Return inactive clients. A null ``is_active`` is treated as active."""
    return clients.filter(~col("is_active"))


def count_new_and_churned_clients(clients: DataFrame, deals: DataFrame) -> DataFrame:
    """Count ``new_clients`` and ``churned`` per ``month_year``.

    No churn date is recorded, so churn is attributed to the month of the client's last won deal,
    falling back to its creation month. Events without a date are excluded.
    """
    last_wins = (
        filter_purchases(deals)
        .groupBy("client_id")
        .agg(F.max("close_date").alias("last_win"))
    )
    churn_month = month_start(coalesce("last_win", "created_at"))
    new_by_month = clients.groupBy(month_start("created_at").alias("month_year"))
    churned_by_month = (
        filter_churned_clients(clients)
        .join(last_wins, "client_id", "left")
        .groupBy(churn_month.alias("month_year"))
    )
    monthly_counts = [
        new_by_month.agg(count("*").alias("new_clients")),
        churned_by_month.agg(count("*").alias("churned")),
    ]
    return sum_by_key(
        union_by_name(monthly_counts).filter(isnotnull("month_year")), ["month_year"]
    )


def client_movement(clients: DataFrame, deals: DataFrame) -> DataFrame:
    """Return new clients, churned clients and the net change per month.

    Months with no new or churned clients are omitted. See ``count_new_and_churned_clients``.
    """
    return (
        count_new_and_churned_clients(clients, deals)
        .select(
            month_key("month_year").alias("month"),
            "new_clients",
            "churned",
            (col("new_clients") - col("churned")).alias("net_change"),
        )
        .orderBy("month")
    )


def cohort_trends(clients: DataFrame, deals: DataFrame) -> DataFrame:
    """Compute buyers and revenue per monthly cohort, by calendar months since client creation.

    Deals won before the client's creation month are excluded.
    """
    cohorts = clients.select("client_id", month_start("created_at").alias("cohort"))
    cohort_sizes = cohorts.groupBy("cohort").agg(count("*").alias("cohort_size"))
    return (
        aggregate_wins(
            filter_purchases(deals),
            "client_id",
            month_start("close_date").alias("bought"),
        )
        .join(cohorts, "client_id")
        .filter(col("bought") >= col("cohort"))
        .groupBy("cohort", "bought")
        .agg(count("*").alias("buying_clients"), total("revenue").alias("revenue"))
        .join(cohort_sizes, "cohort")
        .select(
            month_key("cohort").alias("cohort_month"),
            months_between("bought", "cohort").cast("int").alias("months_since"),
            "cohort_size",
            "buying_clients",
            percent("buying_clients", "cohort_size", RATE).alias("retention_pct"),
            "revenue",
        )
    )


def revenue_bridge(deals: DataFrame, last_year: int) -> DataFrame:
    """Break down the year-over-year revenue change by client movement type.

    A client is ``new`` in its first purchase year, ``returned`` after at least one year without
    purchases and ``lost`` in the first year of such a gap. Otherwise it is ``grown``, ``shrunk``
    or ``flat``.
    """
    purchases = filter_purchases(deals).filter(
        col("close_date") < Period.of(last_year).end
    )
    yr = col("yr")
    revenue = col("revenue")
    previous = col("before")
    client_window = Window.partitionBy("client_id").orderBy("yr")
    yearly_revenue = (
        purchases.groupBy("client_id", F.year("close_date").alias("yr"))
        .agg(total().alias("revenue"))
        .withColumns(
            {
                "before": lag(struct("yr", "revenue")).over(client_window),
                "stays": lead("yr").over(client_window).eqNullSafe(yr + 1),
            }
        )
    )
    movement_type = (
        when(previous.isNull(), "new")
        .when(previous.yr < yr - 1, "returned")
        .when(revenue > previous.revenue, "grown")
        .when(revenue < previous.revenue, "shrunk")
        .otherwise("flat")
    )

    def build_movement(year: Column, label: Column, change: Column) -> Column:
        return struct(
            year.alias("yr"),
            label.alias("movement"),
            amount_or_zero(change).alias("change"),
        )

    this_year = build_movement(
        yr,
        movement_type,
        revenue - amount_or_zero(when(previous.yr == yr - 1, previous.revenue)),
    )
    next_year = when(~col("stays"), build_movement(yr + 1, lit("lost"), -revenue))
    return (
        yearly_revenue.select(inline(array(this_year, next_year)))
        .filter(yr <= last_year)
        .groupBy("yr", "movement")
        .agg(count("*").alias("clients"), total("change").alias("revenue_change"))
    )


def rolling_buyers(deals: DataFrame, days: int = 90) -> DataFrame:
    """Compute trailing revenue, won deals and exact distinct buyers for each date with a win.

    Each date's wins enter the window on that date and exit ``days`` days later. The buyer count
    changes only if the client has no other win in the window. Cumulative sums of these deltas by
    date give all three metrics without duplicating a deal for every window that contains it.
    """
    close_date = col("close_date")
    client_window = Window.partitionBy("client_id").orderBy("close_date")

    def flag_purchase_gap(adjacent_date: Column) -> Column:
        gap_days = F.abs(datediff(close_date, adjacent_date.over(client_window)))
        return ((gap_days.isNull() | (gap_days >= days)) & isnotnull("client_id")).cast(
            "bigint"
        )

    def build_delta(effective_date: Column, sign: int, buyer_flag_col: str) -> Column:
        return struct(
            effective_date.alias("close_date"),
            amount_or_zero(col("revenue") * sign).alias("revenue"),
            (col("deals") * sign).alias("deals"),
            (col(buyer_flag_col) * sign).alias("buying_clients"),
            greatest(col("deals") * sign, lit(0)).alias("wins_that_day"),
        )

    deltas = (
        aggregate_wins(deals.filter(close_date.isNotNull()), "client_id", "close_date")
        .withColumns(
            {
                "enters": flag_purchase_gap(lag(close_date)),
                "leaves": flag_purchase_gap(lead(close_date)),
            }
        )
        .select(
            inline(
                array(
                    build_delta(close_date, 1, "enters"),
                    build_delta(close_date + days, -1, "leaves"),
                )
            )
        )
    )
    date_window = Window.orderBy("close_date")
    return (
        sum_by_key(deltas, ["close_date"])
        .withColumns(
            {
                "revenue": amount_or_zero(F.sum("revenue").over(date_window)),
                "deals": F.sum("deals").over(date_window),
                "buying_clients": F.sum("buying_clients").over(date_window),
            }
        )
        .filter(col("wins_that_day") > 0)
        .drop("wins_that_day")
    )


def repeat_purchases(deals: DataFrame) -> DataFrame:
    """Number each client's purchases, adding days since the previous one and cumulative revenue."""
    purchases = filter_purchases(deals).select(
        "deal_id", "client_id", "close_date", "deal_value"
    )
    numbered = OrderedGroups.many(
        purchases, ["client_id"], ["close_date", "deal_id"]
    ).with_running(
        purchase_no=position(),
        previous_date=running_max("close_date", include_current=False),
        revenue_to_date=running_sum("deal_value"),
    )
    return numbered.rows.select(
        "deal_id",
        "client_id",
        "close_date",
        "purchase_no",
        datediff("close_date", "previous_date").alias("days_since_previous"),
        amount_or_zero("revenue_to_date").alias("revenue_to_date"),
    )


def run_client_movement(spark: SparkSession, source: str) -> DataFrame:
    """Report new and churned clients per month."""
    return client_movement(*read_tables(spark, source, CLIENTS, DEALS))


def run_cohort_trends(spark: SparkSession, source: str) -> DataFrame:
    """Report retention and revenue for each monthly client cohort."""
    return cohort_trends(*read_tables(spark, source, CLIENTS, DEALS))


def run_revenue_bridge(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report the year-over-year revenue change by client movement type."""
    return revenue_bridge(read_table(spark, source, DEALS), as_of.year)


def run_rolling_buyers(spark: SparkSession, source: str, days: int = 90) -> DataFrame:
    """Report trailing revenue, won deals and distinct buyers by date."""
    return rolling_buyers(read_table(spark, source, DEALS), days)


def run_repeat_purchases(spark: SparkSession, source: str) -> DataFrame:
    """Report each client's purchases, numbered chronologically."""
    return repeat_purchases(read_table(spark, source, DEALS))
