"""Top-down, 12-month revenue forecast for each market (client region and state).

Most markets are too noisy to estimate their own trend or seasonality. Total revenue is forecast
instead and allocated by each market's recent share. All history is used, with exponential decay.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    greatest,
    lit,
    map_from_entries,
    posexplode,
    struct,
    when,
)

from dealmill.analytics.kpis import aggregate_wins
from dealmill.functions.measures import amount_or_zero, total
from dealmill.functions.periods import DEFAULT_AS_OF, Period, month_key
from dealmill.models.metrics import compute_mae
from dealmill.schema import CLIENTS, DEALS
from dealmill.sources.scratch import materialize
from dealmill.sources.store import Store
from dealmill.sources.tables import read_tables

TREND_DECAY_PER_MONTH = 0.99
SHARE_DECAY_PER_MONTH = 0.92


def forecast_next_year(history: np.ndarray) -> np.ndarray:
    """Forecast the next 12 months using a linear trend with multiplicative seasonality.

    Zero-revenue months are treated as missing so they don't bias the trend. Fewer than 24 observed
    months can't separate trend from seasonality, so the fallback is the mean since first revenue.
    """
    offsets = np.flatnonzero(history) - len(history)
    if len(offsets) < 24:
        return np.full(12, history.sum() / -offsets[0] if len(offsets) else 0.0)
    revenue = history[offsets]
    weights = TREND_DECAY_PER_MONTH**-offsets
    line = np.polynomial.Polynomial.fit(offsets, revenue, 1, w=np.sqrt(weights))
    trend = np.bincount(
        offsets % 12, weights * np.maximum(line(offsets), revenue.mean() / 100), 12
    )
    seasonality = np.bincount(offsets % 12, weights * revenue, 12) / np.where(
        trend > 0, trend, 1
    )
    return np.maximum(line(np.arange(12)), 0) * seasonality


def market_months(deals: DataFrame, clients: DataFrame, year: int) -> DataFrame:
    """Sum won revenue by market and month through ``year``, whose January has ``offset`` 0."""
    offset = (F.year("close_date") - year) * 12 + F.month("close_date") - 1
    deals_to_year_end = deals.filter(col("close_date") < Period.of(year).end)
    return (
        aggregate_wins(deals_to_year_end, "client_id", offset.alias("offset"))
        .join(clients.select("client_id", "region", "state"), "client_id")
        .groupBy("region", "state", "offset")
        .agg(total("revenue").alias("revenue"))
    )


def revenue_forecast(deals: DataFrame, clients: DataFrame, year: int) -> DataFrame:
    """Return 12 months of forecast and actual revenue per market with a win before ``year``."""
    monthly = materialize(market_months(deals, clients, year), "market-months")
    offset = col("offset")
    clipped_revenue = greatest("revenue", lit(0))
    is_history = offset < 0

    totals = dict(
        monthly.filter(is_history)
        .groupBy("offset")
        .agg(F.sum(clipped_revenue))
        .collect()
    )
    months = np.arange(min(totals, default=0), 0)
    history = np.array([float(totals.get(month, 0)) for month in months])
    total_weight = history @ SHARE_DECAY_PER_MONTH**-months
    forecast_per_weight = lit(
        (forecast_next_year(history) / (total_weight or 1.0)).tolist()
    )

    weight = when(
        is_history, clipped_revenue * F.pow(SHARE_DECAY_PER_MONTH, -offset)
    ).otherwise(0.0)
    last_two_years = when(offset >= -12, struct("offset", "revenue"))
    return (
        monthly.groupBy("region", "state")
        .agg(
            F.min("offset").alias("first_offset"),
            F.sum(weight.cast("decimal(38,16)")).cast("double").alias("weight"),
            map_from_entries(collect_list(last_two_years)).alias("revenue"),
        )
        .filter(col("first_offset") < 0)
        .select("*", posexplode(forecast_per_weight).alias("offset", "per_weight"))
        .select(
            "region",
            "state",
            month_key(add_months(lit(date(year, 1, 1)), offset)).alias("month"),
            amount_or_zero(col("revenue")[offset]).alias("actual"),
            amount_or_zero(col("revenue")[offset - 12]).alias("last_year"),
            (col("weight") * col("per_weight")).alias("forecast"),
        )
    )


def run_revenue_forecast(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Forecast reporting-year revenue per market and evaluate it against a prior-year baseline."""
    deals, clients = read_tables(spark, source, DEALS, CLIENTS, verify=True)
    with Store.at(spark, output, "forecast").commit() as draft:
        forecast = draft.replace(
            "forecast", revenue_forecast(deals, clients, as_of.year)
        )
        draft.replace(
            "quality", compute_mae(forecast, "actual", "forecast", "last_year")
        )
    return forecast
