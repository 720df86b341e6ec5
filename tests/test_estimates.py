"""Tests that sketches and samples stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit

from dealmill.analytics import estimates
from dealmill.functions.stages import WON
from dealmill.schema import CLIENTS, DEALS, PROGRAMS
from dealmill.sources.store import Store
from dealmill.sources.tables import read_tables
from tests.helpers import assert_same_rows, read_rows


def buyers_by_period(source):
    buyers = defaultdict(list)
    for deal in read_rows(source, DEALS):
        day = deal["close_date"]
        client_id = deal["client_id"]
        if deal["stage"] == WON and day and client_id is not None:
            buyers["month", f"{day:%Y-%m}"].append(client_id)
            buyers["quarter", f"{day.year}-Q{(day.month + 2) // 3}"].append(client_id)
            buyers["year", str(day.year)].append(client_id)
    return buyers


@pytest.mark.parametrize("book", ["awkward_book", "empty_book"])
def test_sketches_are_exact_at_low_cardinality(spark, book, request):
    book = request.getfixturevalue(book)
    buyers = buyers_by_period(book)
    expected = [(*period, len(ids), len(set(ids))) for period, ids in buyers.items()]
    assert_same_rows(estimates.run_approx_unique_clients(spark, book), expected)

    quarters = sorted(
        (name, set(ids)) for (grain, name), ids in buyers.items() if grain == "quarter"
    )
    expected = [
        (a, b, len(x), len(x & y)) for (a, x), (b, y) in combinations(quarters, 2)
    ]
    assert_same_rows(estimates.run_approx_client_retention(spark, book), expected)


def test_large_sketches_are_accurate_size_bounded_and_ignore_duplicates(spark):
    def make_wins(start_id, end_id, close_date):
        return spark.range(start_id, end_id).select(
            col("id").alias("client_id"),
            lit(WON).alias("stage"),
            lit(close_date).cast("date").alias("close_date"),
        )

    deals = make_wins(0, 300_000, "2024-01-05").union(
        make_wins(200_000, 600_000, "2024-04-05")
    )
    sketches = estimates.monthly_buyer_sketches(deals)
    assert all(len(row.buyers) < 140_000 for row in sketches.collect())
    counts = estimates.approx_unique_clients(sketches).select(
        "period", "unique_clients"
    )
    assert dict(counts.collect())["2024"] == pytest.approx(600_000, rel=0.03)
    retention = estimates.approx_client_retention(sketches).first()
    assert retention.retained == pytest.approx(100_000, abs=10_000)

    duplicated = estimates.monthly_buyer_sketches(
        deals.union(make_wins(0, 90_000, "2024-01-09")).repartition(3)
    )
    assert_same_rows(
        estimates.approx_unique_clients(duplicated).select(*counts.columns), counts
    )


@pytest.mark.parametrize("book", ["awkward_book", "medium_book"])
def test_approx_quantiles_are_observed_values_within_rank_error(spark, book, request):
    book = request.getfixturevalue(book)
    names = {
        row["program_id"]: row["program_name"] for row in read_rows(book, PROGRAMS)
    }
    groups = defaultdict(list)
    for deal in read_rows(book, DEALS):
        if (
            deal["stage"] == WON
            and deal["deal_value"] is not None
            and deal["program_id"] in names
        ):
            year = deal["close_date"] and deal["close_date"].year
            groups[names[deal["program_id"]], year].append(deal["deal_value"])

    result = estimates.run_approx_deal_quantiles(spark, book).collect()
    assert len(result) == len(groups)
    for row in result:
        values = sorted(groups[row.program_name, row.yr])
        assert row.deals == len(values)
        for name, quantile in estimates.QUANTILES.items():
            low = bisect_left(values, row[name]) + 1
            high = bisect_right(values, row[name])
            tolerance = 0.002 * len(values) + 1
            assert (
                low <= high
                and low - tolerance <= quantile * len(values) <= high + tolerance
            )


def test_stratified_sample_is_complete_unbiased_and_deterministic(
    spark, medium_book, tmp_path
):
    regions = {
        row["client_id"]: row["region"] for row in read_rows(medium_book, CLIENTS)
    }
    strata = defaultdict(list)
    sampled = defaultdict(list)
    for deal in read_rows(medium_book, DEALS):
        strata[regions.get(deal["client_id"])].append(deal)
    sample = estimates.run_deal_sample(spark, medium_book, tmp_path).collect()
    for row in sample:
        sampled[row.region].append(row)

    def won_share(rows):
        return sum(row["stage"] == WON for row in rows) / len(rows)

    for region, population in strata.items():
        assert len({row.deal_id for row in sampled[region]}) == min(
            500, len(population)
        )
        assert sum(row.weight for row in sampled[region]) == pytest.approx(
            len(population)
        )
        assert won_share(sampled[region]) == pytest.approx(
            won_share(population), abs=0.08
        )
    assert Store(spark, tmp_path).read("deal_sample").count() == len(sample)

    deals, clients = read_tables(spark, medium_book, DEALS, CLIENTS)
    assert_same_rows(estimates.deal_sample(deals.repartition(5), clients), sample)
    assert set(estimates.deal_sample(deals, clients, seed=1).collect()) != set(sample)
