"""Deal-level models: win probability, deal value and time to close.

Each job stores its model, ``scores`` for all deals and test-year metrics in ``quality``. A deal's
stage, close date and notes, and its client's active status, are never used as features.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    datediff,
    exp,
    expm1,
    greatest,
    lit,
    ln,
    log1p,
    percentile_approx,
    when,
)

from dealmill.functions.columns import clamp
from dealmill.functions.periods import DEFAULT_AS_OF, Period
from dealmill.functions.stages import is_closed, is_won
from dealmill.models.metrics import compute_mae, compute_ranking_metrics
from dealmill.models.regression import LINEAR, LOGISTIC, ModelSpec, RegressionModel
from dealmill.operators.joins import lookup_join
from dealmill.schema import CLIENTS, DEALS, PROGRAMS
from dealmill.sources.scratch import materialize
from dealmill.sources.store import Draft, Store
from dealmill.sources.tables import StarSchema, read_star, read_tables


def build_win_spec() -> ModelSpec:
    tenure_days = datediff("created_at", "hire_date")
    return ModelSpec(
        LOGISTIC,
        numbers={
            "markup": _log_markup(),
            "rep_experience": clamp(tenure_days / 365, 0, 1),
        },
        categories={"program": "program_id"},
        shrinkage={"industry": 4, "rep_id": 8, "client_id": 4},
    )


def value_recipe() -> ModelSpec:
    log_price = ln("base_price")
    return ModelSpec(
        LINEAR,
        numbers={"log_price": log_price, "client_age": _log_client_age()},
        categories={"program": "program_id", "free": log_price.isNull()},
        shrinkage={"industry": 4, "client_id": 1},
    )


def close_time_recipe() -> ModelSpec:
    return ModelSpec(
        LINEAR,
        numbers={"markup": _log_markup(), "client_age": _log_client_age()},
        categories={"program": "program_id"},
        shrinkage={"industry": 8, "client_id": 8},
    )


def enrich_deals(
    deals: DataFrame, clients: DataFrame, programs: DataFrame
) -> DataFrame:
    """Join deals to the program and client attributes used as model features."""
    client_dim = clients.select(
        "client_id", "industry", col("created_at").alias("client_since")
    )
    prices = programs.select("program_id", "base_price")
    priced_deals = lookup_join(deals.drop("notes"), prices, "program_id", "left")
    return lookup_join(priced_deals, client_dim, "client_id", "left", profile=deals)


def win_probability(star: StarSchema, store: Store, test_year: int) -> DataFrame:
    """Predict each deal's win probability, training on deals closed before the test year."""
    enriched_deals = enrich_deals(star.deals, star.clients, star.programs)
    hire_dates = star.reps.select("rep_id", "hire_date")
    enriched_deals = lookup_join(
        enriched_deals, hire_dates, "rep_id", "left", profile=star.deals
    )
    won = when(is_closed(), is_won())
    with store.commit() as draft:
        scores = _fit_and_predict(
            build_win_spec(), enriched_deals, won.cast("double"), test_year, draft
        ).select(
            "deal_id", "split", won.alias("won"), col("prediction").alias("probability")
        )
        scores = draft.replace("scores", scores)
        draft.replace(
            "quality",
            compute_ranking_metrics(
                _filter_split(scores, "test"), "won", "probability"
            ),
        )
    return scores


def deal_value_estimate(
    enriched_deals: DataFrame, store: Store, test_year: int
) -> DataFrame:
    """Predict each deal's value, training on positive-value deals won before the test year.

    Log-transforming the label makes effects multiplicative and limits the influence of outliers.
    """
    label = when(is_won() & (col("deal_value") > 0), ln("deal_value"))
    with store.commit() as draft:
        scores = _fit_and_predict(
            value_recipe(), enriched_deals, label, test_year, draft
        ).select("deal_id", "split", "deal_value", exp("prediction").alias("estimate"))
        return _write_scores_and_metrics(scores, "deal_value", "estimate", draft)


def close_time_estimate(
    enriched_deals: DataFrame, store: Store, test_year: int
) -> DataFrame:
    """Predict each deal's days to close, training on deals closed before the test year."""
    days_to_close = datediff("close_date", "created_at")
    actual = when(is_closed() & (days_to_close >= 0), days_to_close)
    predicted = greatest(expm1("prediction"), lit(0.0))
    with store.commit() as draft:
        scores = _fit_and_predict(
            close_time_recipe(), enriched_deals, log1p(actual), test_year, draft
        ).select(
            "deal_id",
            "split",
            actual.alias("actual_days"),
            predicted.alias("predicted_days"),
        )
        return _write_scores_and_metrics(scores, "actual_days", "predicted_days", draft)


def _fit_and_predict(
    spec: ModelSpec,
    enriched_deals: DataFrame,
    label: Column,
    test_year: int,
    draft: Draft,
) -> DataFrame:
    """Fit on labelled deals closed before the test year, then score all deals."""
    test_period = Period.of(test_year)
    split = (
        when(label.isNull(), "score")
        .when(col("close_date") < test_period.start, "train")
        .when(col("close_date") < test_period.end, "test")
        .otherwise("score")
    )
    examples = materialize(
        enriched_deals.withColumns({"label": label, "split": split}), "examples"
    )
    return RegressionModel.fit(spec, _filter_split(examples, "train"), draft).predict(
        examples
    )


def _write_scores_and_metrics(
    scores: DataFrame, actual_col: str, prediction_col: str, draft: Draft
) -> DataFrame:
    """Write the scores and the test MAE of both the model and a training-median baseline."""
    scores = draft.replace("scores", scores)
    median = (
        _filter_split(scores, "train").agg(percentile_approx(actual_col, 0.5)).scalar()
    )
    draft.replace(
        "quality",
        compute_mae(_filter_split(scores, "test"), actual_col, prediction_col, median),
    )
    return scores


def _filter_split(df: DataFrame, split: str) -> DataFrame:
    return df.filter(col("split") == split)


def _log_markup() -> Column:
    """Return the clamped log ratio of deal value to list price; null unless both are positive."""
    return clamp(ln("deal_value") - ln("base_price"), -1, 1)


def _log_client_age() -> Column:
    return log1p(clamp(datediff("created_at", "client_since") / 365, 0, 10))


def run_win_probability(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Train the win probability model and score all deals."""
    star = read_star(spark, source, verify=True)
    return win_probability(star, Store.at(spark, output, "win-probability"), as_of.year)


def run_deal_value_estimate(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Train the deal value model and score all deals."""
    enriched_deals = enrich_deals(
        *read_tables(spark, source, DEALS, CLIENTS, PROGRAMS, verify=True)
    )
    return deal_value_estimate(
        enriched_deals, Store.at(spark, output, "deal-value"), as_of.year
    )


def run_close_time_estimate(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Train the time-to-close model and score all deals."""
    enriched_deals = enrich_deals(
        *read_tables(spark, source, DEALS, CLIENTS, PROGRAMS, verify=True)
    )
    return close_time_estimate(
        enriched_deals, Store.at(spark, output, "close-time"), as_of.year
    )
