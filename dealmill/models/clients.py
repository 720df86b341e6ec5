"""Client-level models: lapse (churn) prediction and RFM segmentation."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    lit,
    log1p,
    make_date,
    stddev_pop,
    struct,
    when,
)

from dealmill.analytics.retention import filter_purchases
from dealmill.functions.measures import total
from dealmill.functions.periods import DEFAULT_AS_OF, Period
from dealmill.functions.stages import is_closed, is_won
from dealmill.models.metrics import compute_ranking_metrics
from dealmill.models.regression import LOGISTIC, ModelSpec, RegressionModel
from dealmill.operators.rows import literal_rows
from dealmill.schema import CLIENTS, DEALS
from dealmill.sources.scratch import materialize
from dealmill.sources.store import Store
from dealmill.sources.tables import read_tables

RISK_DECIMALS = 6
SEGMENT_MEASURES = ("recency_days", "wins", "revenue")
MIN_SPREAD = 1e-9
MAX_STEPS = 500


def build_lapse_spec() -> ModelSpec:
    numeric_features = {
        "log_wins": log1p("past_wins"),
        "log_losses": log1p(F.col("past_deals") - F.col("past_wins")),
        "log_recent_deals": log1p("recent_deals"),
        "log_idle_days": log1p("idle_days"),
        "log_known_days": log1p("known_days"),
    }
    return ModelSpec(
        LOGISTIC, numeric_features, shrinkage={"industry": 4}, row_key="client_id"
    )


def buying_records(deals: DataFrame, clients: DataFrame, years: list[int]) -> DataFrame:
    """Build point-in-time features at the start of each ``yr`` for clients with a prior purchase.

    Only the ``lapsed`` label (no wins in that year) depends on deals from that year onwards.
    """
    year_start = make_date("yr", lit(1), lit(1))
    years_ago = F.col("yr") - F.year("close_date")
    past_close_date = when(years_ago > 0, F.col("close_date"))
    return (
        deals.filter(is_closed() & (F.col("close_date") < Period.of(max(years)).end))
        .withColumn("yr", explode(lit(years)))
        .groupBy("client_id", "yr")
        .agg(
            count_if(is_won() & (years_ago > 0)).alias("past_wins"),
            count_if(years_ago > 0).alias("past_deals"),
            count_if(years_ago == 1).alias("recent_deals"),
            F.max(when(is_won(), past_close_date)).alias("last_win"),
            datediff(year_start, F.max(past_close_date)).alias("idle_days"),
            datediff(year_start, F.min(past_close_date)).alias("known_days"),
            (count_if(is_won() & (years_ago == 0)) == 0).alias("lapsed"),
        )
        .filter(F.col("past_wins") > 0)
        .join(clients.select("client_id", "industry"), "client_id")
    )


def client_lapse_risk(
    deals: DataFrame, clients: DataFrame, store: Store, year: int
) -> DataFrame:
    """Predict each past buyer's probability of making no purchase in ``year``, as of its start.

    The model is trained on the previous year, whose labels were already known at that point.
    """
    features = materialize(
        buying_records(deals, clients, [year - 1, year]), "buying-records"
    )
    train_df = features.filter(F.col("yr") < year).withColumn(
        "label", F.col("lapsed").cast("double")
    )
    with store.commit() as draft:
        model = RegressionModel.fit(build_lapse_spec(), train_df, draft)
        scores = model.predict(features.filter(F.col("yr") == year)).select(
            *["client_id", "past_wins", "last_win", "lapsed"],
            F.round("prediction", RISK_DECIMALS).alias("risk"),
        )
        scores = draft.replace("scores", scores)
        draft.replace("quality", compute_ranking_metrics(scores, "lapsed", "risk"))
    return scores


def compute_rfm(deals: DataFrame, clients: DataFrame, as_of: date) -> DataFrame:
    """Compute recency, frequency and revenue for each known client with a win by ``as_of``."""
    return (
        filter_purchases(deals)
        .filter(F.col("close_date") <= as_of)
        .groupBy("client_id")
        .agg(
            datediff(lit(as_of), F.max("close_date")).alias("recency_days"),
            count("*").alias("wins"),
            total().alias("revenue"),
        )
        .join(clients, "client_id", "left_semi")
    )


def client_segments(
    rfm_df: DataFrame, store: Store, k: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster the output of ``compute_rfm`` using k-means on standardized log features.

    Segments are numbered from 0 in ascending order of revenue. The ``scaling`` and ``centres``
    tables are stored alongside ``client_segments`` so that new clients can be assigned later.
    """
    spark = store.spark
    rfm_df = materialize(rfm_df, "buyers")
    log_cols = {name: log1p(greatest(name, lit(0))) for name in SEGMENT_MEASURES}
    stats = rfm_df.agg(
        *[
            struct(avg(col), stddev_pop(col)).alias(name)
            for name, col in log_cols.items()
        ]
    ).first()
    scaling = [
        {"measure": name, "mean": mean or 0.0, "spread": max(std or 0.0, MIN_SPREAD)}
        for name, (mean, std) in zip(log_cols, stats)
    ]
    features = [
        (log_cols[row["measure"]] - row["mean"]) / row["spread"] for row in scaling
    ]

    centroids = sorted(_fit_centroids(rfm_df, features, k, seed), key=lambda c: c[::-1])
    distances = array(*[_squared_distance(features, c) for c in centroids])
    nearest_segment = (array_position(distances, array_min(distances)) - 1).cast("int")
    centroid_rows = [
        {"segment": i, **dict(zip(log_cols, c))} for i, c in enumerate(centroids)
    ]
    tables = {
        "client_segments": rfm_df.withColumn("segment", nearest_segment),
        "scaling": literal_rows(spark, scaling),
        "centres": literal_rows(spark, centroid_rows),
    }
    with store.commit() as draft:
        return draft.replace_all(tables)["client_segments"]


def _fit_centroids(
    rfm_df: DataFrame, features: list[Column], k: int, seed: int
) -> list[list[float]]:
    """Fit k-means centroids. With at most ``k`` distinct points, each is its own centroid."""
    points = rfm_df.select(array(*features).alias("point"))
    distinct_points = [row.point for row in points.distinct().limit(k + 1).collect()]
    if len(distinct_points) <= k:
        return distinct_points or [[0.0] * len(features)]
    kmeans = KMeans(k=k, seed=seed, maxIter=MAX_STEPS, tol=2e-3)
    model = kmeans.fit(points.select(array_to_vector("point").alias("features")))
    if model.summary.numIter >= MAX_STEPS:
        raise ArithmeticError(f"the segments did not converge in {MAX_STEPS} steps")
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _squared_distance(features: list[Column], centroid: list[float]) -> Column:
    return sum(
        (feature - coordinate) ** 2 for feature, coordinate in zip(features, centroid)
    )


def run_client_lapse_risk(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Predict which past buyers will make no purchase in the reporting year."""
    deals, clients = read_tables(spark, source, DEALS, CLIENTS, verify=True)
    return client_lapse_risk(
        deals, clients, Store.at(spark, output, "lapse-risk"), as_of.year
    )


def run_client_segments(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Cluster clients with purchases into five segments by recency, frequency and revenue."""
    deals, clients = read_tables(spark, source, DEALS, CLIENTS, verify=True)
    rfm_df = compute_rfm(deals, clients, as_of)
    return client_segments(rfm_df, Store.at(spark, output, "client-segments"))
