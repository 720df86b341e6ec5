"""Tests that the models beat their baselines on a holdout year and handle edge-case data."""

from datetime import date, timedelta
from decimal import Decimal
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, expr, lit, when

from dealmill.catalog import discover_jobs
from dealmill.functions.periods import week_start
from dealmill.functions.stages import LOST, WON
from dealmill.models import anomalies, clients, deals, forecast, recommend, regression
from dealmill.models.regression import LINEAR, LOGISTIC, ModelSpec, RegressionModel
from dealmill.schema import CLIENTS, DEALS, PROGRAMS, STAR
from dealmill.session import run_concurrently
from dealmill.sources.store import Store
from dealmill.sources.tables import read_tables
from tests.helpers import (
    assert_same_rows,
    make_df,
    read_rows,
    make_table_df,
    collect_tuples,
    write_source_tables,
)

PREDICTION_COLUMNS = {
    "win_probability": "probability",
    "deal_value_estimate": "estimate",
    "close_time_estimate": "predicted_days",
    "client_lapse_risk": "risk",
    "client_segments": "segment",
    "revenue_forecast": "forecast",
    "revenue_anomalies": "expected",
    "next_program": "score",
}


def auc(labels, scores):
    labels = np.array(labels, bool)
    scores = np.array(scores)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def quality(spark, output):
    return Store(spark, output).read("quality").first()


def test_win_probability_meets_auc_threshold_and_is_calibrated(
    spark, medium_book, tmp_path
):
    scores = deals.run_win_probability(spark, medium_book, tmp_path)
    test = scores.where("split = 'test'").toPandas()
    assert auc(test.won, test.probability) > 0.68
    assert test.probability.mean() == pytest.approx(test.won.mean(), abs=0.03)
    assert quality(spark, tmp_path).auc == pytest.approx(
        auc(test.won, test.probability), abs=1e-3
    )


@pytest.mark.parametrize(
    ("name", "actual", "recipe", "limit"),
    [
        ("deal_value_estimate", "deal_value", deals.value_recipe, 0.5),
        ("close_time_estimate", "actual_days", deals.close_time_recipe, 0.7),
    ],
)
def test_regression_models_beat_median_baseline_and_can_be_reloaded(
    spark, medium_book, tmp_path, name, actual, recipe, limit
):
    scores = (
        discover_jobs()[name](spark, medium_book, tmp_path)
        .toPandas()
        .astype({actual: float})
    )
    test = scores[scores.split == "test"]
    train = scores[scores.split == "train"]
    mae = (test[actual] - test[PREDICTION_COLUMNS[name]]).abs().mean()
    assert mae < limit * (test[actual] - train[actual].median()).abs().mean()
    assert quality(spark, tmp_path).model_error == pytest.approx(mae)

    enriched = deals.enrich_deals(
        *read_tables(spark, medium_book, DEALS, CLIENTS, PROGRAMS)
    )
    rescored = (
        RegressionModel.load(recipe(), Store(spark, tmp_path))
        .predict(enriched)
        .toPandas()
    )
    joined = scores.merge(rescored, on="deal_id")
    assert np.corrcoef(joined[PREDICTION_COLUMNS[name]], np.exp(joined.prediction))[
        0, 1
    ] == pytest.approx(1)


def test_labels_and_splits_match_source_deals(spark, awkward_book):
    def get_split(deal, is_labelled):
        year = deal["close_date"].year if is_labelled and deal["close_date"] else 9999
        return "train" if year < 2024 else "test" if year == 2024 else "score"

    wins, values, durations = [], [], []
    for deal in read_rows(awkward_book, DEALS):
        deal_id = deal["deal_id"]
        value = deal["deal_value"]
        won = {WON: True, LOST: False}.get(deal["stage"])
        has_duration = won is not None and deal["close_date"] and deal["created_at"]
        days = (deal["close_date"] - deal["created_at"]).days if has_duration else -1
        wins.append((deal_id, get_split(deal, won is not None), won))
        values.append((deal_id, get_split(deal, won and (value or 0) > 0), value))
        durations.append(
            (deal_id, get_split(deal, days >= 0), days if days >= 0 else None)
        )
    jobs = (
        deals.run_win_probability,
        deals.run_deal_value_estimate,
        deals.run_close_time_estimate,
    )
    for job, expected in zip(jobs, (wins, values, durations)):
        assert_same_rows(
            [row[:3] for row in job(spark, awkward_book).collect()], expected
        )


def test_fit_learns_an_effect_for_every_industry(spark, tmp_path):
    train = spark.range(7_000).selectExpr(
        "id AS client_id", "string(id % 700) AS industry", "double(id % 2) AS label"
    )
    feature_names = "past_wins", "past_deals", "recent_deals", "idle_days", "known_days"
    features = dict.fromkeys(feature_names, lit(1))
    with Store(spark, tmp_path).commit() as txn:
        model = RegressionModel.fit(
            clients.build_lapse_spec(), train.withColumns(features), txn
        )
    effects = dict(model.effects["industry"].collect())
    assert {name: effect > 0 for name, effect in effects.items()} == {
        str(n): n % 2 == 1 for n in range(700)
    }


def test_fit_uses_exact_values_and_raises_on_non_convergence(
    spark, tmp_path, monkeypatch
):
    train = spark.range(50_000).selectExpr("id / 5e5 AS x", "1 + 3 * x AS label")
    with Store(spark, tmp_path).commit() as txn:
        model = RegressionModel.fit(ModelSpec(LINEAR, {"x": col("x")}), train, txn)
        assert model.coefficients == pytest.approx({"intercept": 1, "x": 3}, rel=0.01)
        monkeypatch.setattr(regression, "MAX_STEPS", 2)
        with pytest.raises(ArithmeticError, match="did not converge"):
            binary_train = train.withColumn("label", expr("double(x > 0.02)"))
            RegressionModel.fit(ModelSpec(LOGISTIC, {"x": col("x")}), binary_train, txn)


def test_segmentation_raises_on_non_convergence(spark, small_book, monkeypatch):
    monkeypatch.setattr(clients, "MAX_STEPS", 1)
    with pytest.raises(ArithmeticError, match="did not converge"):
        clients.run_client_segments(spark, small_book)


def test_lapse_risk_ranks_clients(spark, medium_book):
    scores = clients.run_client_lapse_risk(spark, medium_book).toPandas()
    assert auc(scores.lapsed, scores.risk) > 0.77

    win_dates = {row["client_id"]: [] for row in read_rows(medium_book, CLIENTS)}
    for deal in read_rows(medium_book, DEALS):
        if (
            deal["stage"] == WON
            and deal["close_date"]
            and deal["client_id"] in win_dates
        ):
            win_dates[deal["client_id"]].append(deal["close_date"])
    expected = [
        (
            client_id,
            len(prior_dates),
            max(prior_dates),
            all(day.year != 2024 for day in dates),
        )
        for client_id, dates in win_dates.items()
        if (prior_dates := [day for day in dates if day.year < 2024])
    ]
    assert_same_rows(
        list(scores.drop(columns="risk").itertuples(index=False)), expected
    )


@pytest.mark.parametrize("book", ["small_book", "medium_book"])
def test_segmentation_converges_to_compact_clusters(spark, book, request, tmp_path):
    result = clients.run_client_segments(
        spark, request.getfixturevalue(book), tmp_path
    ).toPandas()
    log_rfm = np.log1p(
        result[["recency_days", "wins", "revenue"]].astype(float).clip(lower=0)
    )
    points = (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)
    centroids = points.groupby(result.segment).mean().to_numpy()
    distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert sorted(set(result.segment)) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == result.segment).mean() > 0.98
    assert distances[np.arange(len(result)), result.segment].sum() < 0.4 * points.size
    stored = np.array(sorted(collect_tuples(Store(spark, tmp_path).read("centres"))))
    assert stored[:, 1:] == pytest.approx(centroids, abs=0.05)


def test_recommendations_beat_popularity_baseline(spark, medium_book, tmp_path):
    client_ids = {row["client_id"] for row in read_rows(medium_book, CLIENTS)}
    catalogue = sorted(row["program_id"] for row in read_rows(medium_book, PROGRAMS))
    sales = {
        (deal["client_id"], deal["program_id"], deal["close_date"].year)
        for deal in read_rows(medium_book, DEALS)
        if deal["stage"] == WON and deal["close_date"]
    }
    owned = {
        (c, p)
        for c, p, year in sales
        if year < 2024 and c in client_ids and p in catalogue
    }
    by_popularity = sorted(
        catalogue, key=lambda program: -sum(p == program for _, p in owned)
    )
    baseline = [
        (client, program, 2024) in sales
        for client in {c for c, _ in owned}
        for program in [p for p in by_popularity if (client, p) not in owned][:3]
    ]

    result = recommend.run_next_program(spark, medium_book, tmp_path).collect()
    recommended = {(row.client_id, row.program_id) for row in result}
    assert len(recommended - owned) == len(result) == len(baseline)
    assert all(
        row.hit == ((row.client_id, row.program_id, 2024) in sales) for row in result
    )
    assert tuple(quality(spark, tmp_path)) == (
        sum(row.hit for row in result),
        sum(baseline),
    )
    assert sum(row.hit for row in result) > 1.5 * sum(baseline)


def test_forecast_beats_seasonal_naive_baseline(spark, medium_book):
    result = forecast.run_revenue_forecast(spark, medium_book).collect()
    markets = {
        row["client_id"]: (row["region"], row["state"])
        for row in read_rows(medium_book, CLIENTS)
    }
    revenue = {}
    for deal in read_rows(medium_book, DEALS):
        if deal["stage"] == WON and deal["close_date"] and deal["client_id"] in markets:
            key = (*markets[deal["client_id"]], f"{deal['close_date']:%Y-%m}")
            revenue[key] = revenue.get(key, 0) + (deal["deal_value"] or 0)
    assert len(result) == 12 * len({key[:2] for key in revenue if key[2] < "2024"})
    for row in result:
        assert row.actual == revenue.get(row[:3], 0)
        assert row.last_year == revenue.get(
            (*row[:2], row.month.replace("2024", "2023")), 0
        )
    error = sum(abs(float(row.actual) - row.forecast) for row in result)
    assert error < 0.9 * sum(abs(float(row.actual - row.last_year)) for row in result)


def test_forecast_uses_earliest_year_of_history(spark, small_book):
    deals_df, clients_df = read_tables(spark, small_book, DEALS, CLIENTS)
    inflated_value = expr("if(year(close_date) = 2019, 999999, deal_value)")
    before, after = (
        sum(
            row.forecast
            for row in forecast.revenue_forecast(df, clients_df, 2024).collect()
        )
        for df in (deals_df, deals_df.withColumn("deal_value", inflated_value))
    )
    assert after != pytest.approx(before, rel=0.01)
    result = forecast.revenue_forecast(
        deals_df.where("year(close_date) = 2019"), clients_df, 2024
    )
    assert sum(row.forecast for row in result.collect()) > 0


def test_forecast_extrapolates_trend_and_seasonality():
    months = np.arange(60)
    series = (100 + 2 * months) * np.where(months % 12 == 5, 1.5, 1.0)
    assert forecast.forecast_next_year(series[:48]) == pytest.approx(
        series[48:], rel=0.02
    )
    assert forecast.forecast_next_year(np.array([0, 0, 3.0, 5.0])) == pytest.approx(
        [4] * 12
    )


def test_detects_injected_anomalies_despite_trend_and_seasonality(spark):
    rng = np.random.default_rng(0)
    weeks = [date(2020, 1, 6) + timedelta(weeks=n) for n in range(260)]
    baseline = [
        (1_000 + 10 * n) * (1.1 if week.month == 12 else 1)
        for n, week in enumerate(weeks)
    ]
    rows = [
        ["region", None, week, revenue * rng.uniform(0.9, 1.1), 60, 100]
        for week, revenue in zip(weeks, baseline)
    ]
    rows[80][3] *= 2
    rows[150][3] = 0.0
    rows[200][4] = 25
    schema = "dimension string, segment string, week_start date, revenue double"
    schema += ", won bigint, closed bigint"
    result = anomalies.revenue_anomalies(make_df(spark, schema, rows))
    assert_same_rows(
        result.select("week_start", "metric", "direction"),
        [
            (weeks[80], "revenue", "high"),
            (weeks[150], "revenue", "low"),
            (weeks[200], "win_rate_pct", "low"),
        ],
    )


def test_flags_week_in_which_a_program_loses_every_deal(spark, medium_book):
    deals_df, clients_df, programs_df = read_tables(
        spark, medium_book, DEALS, CLIENTS, PROGRAMS
    )
    monday = date(2024, 5, 13)
    ranked = (
        deals_df.groupBy("program_id")
        .count()
        .join(programs_df, "program_id")
        .sort(desc("count"))
    )
    program = ranked.first()
    is_target = (col("program_id") == program.program_id) & (
        week_start("close_date") == monday
    )
    modified_df = deals_df.withColumn(
        "stage", when(is_target, LOST).otherwise(col("stage"))
    )

    series = anomalies.build_weekly_series(
        modified_df, clients_df, programs_df, date(2024, 12, 31)
    )
    flags = collect_tuples(
        anomalies.revenue_anomalies(series).select("segment", "week_start", "metric")
    )
    for metric in ("revenue", "win_rate_pct"):
        assert (program.program_name, monday, metric) in flags
    assert len(flags) < 0.01 * series.count()


def test_weekly_series_zero_fills_only_short_gaps_and_drops_partial_week(spark):
    base_deal = {"program_id": 1, "deal_value": Decimal(7)}
    rows = [
        {**base_deal, "deal_id": day, "stage": stage, "close_date": date(2024, 1, day)}
        for day, stage in [(2, WON), (7, LOST), (16, WON), (30, WON)]
    ]
    rows.append(
        {**base_deal, "deal_id": 0, "stage": LOST, "close_date": date(2015, 1, 1)}
    )
    series = anomalies.build_weekly_series(
        make_table_df(spark, DEALS, rows),
        make_table_df(spark, CLIENTS, []),
        make_table_df(spark, PROGRAMS, [{"program_id": 1, "program_name": "Core"}]),
        date(2024, 1, 31),
    )
    result = collect_tuples(
        series.orderBy("week_start").select("revenue", "won", "closed")
    )
    assert result == [(0, 0, 1), (7, 1, 2), (0, 0, 0), (7, 1, 1), (0, 0, 0)]


@pytest.fixture(scope="module")
def rewritten_year(small_book, tmp_path_factory):
    """Write a copy of the small dataset with every holdout-year outcome flipped."""
    tables = {table: read_rows(small_book, table) for table in STAR}
    for deal in tables[DEALS]:
        if deal["close_date"] and deal["close_date"].year >= 2024:
            deal["stage"] = LOST if deal["stage"] == WON else WON
            deal["close_date"] += timedelta(days=20)
    for client in tables[CLIENTS]:
        client["is_active"] = not client["is_active"]
    return write_source_tables(tmp_path_factory.mktemp("rewritten"), tables)


@pytest.mark.parametrize(
    ("name", "keys"),
    [
        ("win_probability", ["deal_id"]),
        ("deal_value_estimate", ["deal_id"]),
        ("close_time_estimate", ["deal_id"]),
        ("client_lapse_risk", ["client_id"]),
        ("revenue_forecast", ["region", "state", "month"]),
        ("next_program", ["client_id", "position", "program_id"]),
    ],
)
def test_no_data_leakage_from_holdout_year(
    spark, small_book, rewritten_year, name, keys
):
    before, after = (
        discover_jobs()[name](spark, source).select(*keys, PREDICTION_COLUMNS[name])
        for source in (small_book, rewritten_year)
    )
    assert_same_rows(after, before)


@pytest.fixture(scope="module")
def one_deal_book(tmp_path_factory):
    ids = {"deal_id": 1, "client_id": 1, "program_id": 1}
    dates = {"created_at": date(2022, 5, 1), "close_date": date(2022, 5, 1)}
    tables = {
        DEALS: [{**ids, **dates, "stage": WON, "deal_value": Decimal(1)}],
        CLIENTS: [{"client_id": 1, "client_name": "Only"}],
        PROGRAMS: [
            {"program_id": 1, "program_name": "Core"},
            {"program_id": 2, "program_name": "Plus"},
        ],
    }
    return write_source_tables(tmp_path_factory.mktemp("one-deal"), tables)


@pytest.mark.parametrize("book", ["awkward_book", "one_deal_book", "empty_book"])
def test_predictions_are_finite_and_non_negative_on_edge_cases(strained, book, request):
    book = request.getfixturevalue(book)

    def check_predictions(name):
        result = discover_jobs()[name](strained, book)
        values = [row[PREDICTION_COLUMNS[name]] for row in result.collect()]
        assert all(0 <= value < float("inf") for value in values), name
        assert "deal_id" not in result.columns or len(values) == len(
            read_rows(book, DEALS)
        ), name

    run_concurrently(
        strained, [partial(check_predictions, name) for name in PREDICTION_COLUMNS]
    )
