"""Approximate analytics using sketches and samples, where full data is costly or impractical."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    create_map,
    date_format,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    percentile_approx,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    xxhash64,
    year,
)

from dealmill.analytics.retention import filter_purchases
from dealmill.functions.periods import month_key, month_start, quarter_key
from dealmill.functions.stages import is_won
from dealmill.operators.joins import lookup_join
from dealmill.operators.rows import top_n
from dealmill.schema import AMOUNT, CLIENTS, DEALS, PROGRAMS
from dealmill.sources.scratch import materialize
from dealmill.sources.store import publish
from dealmill.sources.tables import read_table, read_tables

# A Theta sketch of 2^14 entries takes at most 128 KB and has a standard error of 0.8%.
SKETCH_LG_NOM_ENTRIES = 14
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
QUANTILE_ACCURACY = 1_000


def monthly_buyer_sketches(deals: DataFrame) -> DataFrame:
    """Return the won ``deals`` count and a mergeable ``buyers`` Theta sketch per ``month_year``.

    A sketch keeps the smallest client id hashes, so row order and duplicates don't affect it.
    """
    return (
        filter_purchases(deals)
        .groupBy(month_start("close_date").alias("month_year"))
        .agg(
            count("*").alias("deals"),
            theta_sketch_agg("client_id", SKETCH_LG_NOM_ENTRIES).alias("buyers"),
        )
    )


def approx_unique_clients(sketches: DataFrame) -> DataFrame:
    """Roll up sketches into win counts and estimated distinct buyers by month, quarter and year."""
    grains = create_map(
        *[lit("month"), month_key("month_year")],
        *[lit("quarter"), quarter_key("month_year")],
        *[lit("year"), date_format("month_year", "yyyy")],
    )
    return (
        sketches.select("deals", "buyers", explode(grains).alias("grain", "period"))
        .groupBy("grain", "period")
        .agg(
            F.sum("deals").alias("deals"),
            theta_sketch_estimate(_union_buyer_sketches()).alias("unique_clients"),
        )
    )


def approx_client_retention(sketches: DataFrame) -> DataFrame:
    """Estimate how many clients bought in both quarters, for each pair of quarters with buyers.

    There is one sketch per quarter, so the cost depends only on the number of quarters.
    """
    quarters = materialize(
        sketches.groupBy(trunc("month_year", "quarter").alias("quarter")).agg(
            _union_buyer_sketches().alias("buyers")
        ),
        "quarter-sketches",
    )
    quarter_range = sequence("quarter", "last", expr("INTERVAL 3 MONTHS"))
    cohort_size = theta_sketch_estimate("buyers")
    retained_count = theta_sketch_estimate(theta_intersection("buyers", "later_buyers"))
    return (
        quarters.select(
            "quarter", quarters.agg(F.max("quarter")).scalar().alias("last")
        )
        .select("quarter", explode(quarter_range).alias("later"))
        .filter(col("later") > col("quarter"))
        .join(quarters.toDF("later", "later_buyers"), "later")
        .join(quarters, "quarter")
        .select(
            quarter_key("quarter").alias("from_quarter"),
            quarter_key("later").alias("to_quarter"),
            cohort_size.alias("from_clients"),
            least(retained_count, cohort_size).alias("retained"),
        )
    )


def _union_buyer_sketches() -> Column:
    return theta_union_agg("buyers", SKETCH_LG_NOM_ENTRIES)


def approx_deal_quantiles(deals: DataFrame, programs: DataFrame) -> DataFrame:
    """Estimate quantiles of won deal value per program name and year.

    Each estimate is an actual deal value, with a rank error of at most 0.1%.
    """
    valued_wins = deals.filter(is_won() & isnotnull("deal_value"))
    cents = (col("deal_value") * 100).cast("bigint")
    estimates = percentile_approx(cents, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        lookup_join(
            valued_wins, programs.select("program_id", "program_name"), "program_id"
        )
        .groupBy("program_name", year("close_date").alias("yr"))
        .agg(count("*").alias("deals"), estimates.alias("cents"))
        .withColumns(
            {
                name: (col("cents")[index].cast("decimal(14,0)") / 100).cast(AMOUNT)
                for index, name in enumerate(QUANTILES)
            }
        )
        .drop("cents")
    )


def find_heavy_hitter_clients(deals: DataFrame, one_in: int = 1_000) -> DataFrame:
    """Return clients that account for at least ``1 / one_in`` of the deals created in a year.

    Counts are exact: partial aggregation before the shuffle makes them cheap enough that no
    sketch is needed.
    """
    valid_deals = deals.filter(isnotnull("client_id") & isnotnull("created_at"))
    client_counts = valid_deals.groupBy(
        year("created_at").alias("yr"), "client_id"
    ).agg(count("*").alias("deals"))
    yearly_totals = client_counts.groupBy("yr").agg(F.sum("deals").alias("year_deals"))
    return client_counts.join(broadcast(yearly_totals), "yr").filter(
        col("deals") * one_in >= col("year_deals")
    )


def deal_sample(
    deals: DataFrame, clients: DataFrame, size: int = 500, seed: int = 0
) -> DataFrame:
    """Sample ``size`` deals uniformly from each client region and add a sampling ``weight``.

    Each deal gets a pseudorandom key by hashing its id with the seed, and the smallest keys per
    region are selected. Keys above a threshold are filtered out before ranking (Meng, "Scalable
    simple random sampling and stratified sampling", ICML 2013). The probability that this
    undersamples a region is below 1e-40.
    """
    regions = clients.select("client_id", "region")
    strata = materialize(
        deals.groupBy("client_id")
        .count()
        .join(regions, "client_id", "left")
        .groupBy("region")
        .agg(F.sum("count").alias("stratum_deals")),
        "strata",
    )
    deals_with_region = lookup_join(deals, regions, "client_id", "left")
    random_key = xxhash64(lit(seed), "deal_id") / 2.0**64 + 0.5
    candidates = lookup_join(
        deals_with_region, strata, "region", nulls_equal=True
    ).filter(random_key * col("stratum_deals") <= 2 * size + 200)
    weight = col("stratum_deals") / least("stratum_deals", lit(size))
    return top_n(candidates, size, [random_key, "deal_id"], ["region"]).select(
        *["deal_id", "region", "stage", "deal_value", "close_date", "stratum_deals"],
        weight.alias("weight"),
    )


def run_approx_unique_clients(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish monthly buyer sketches and use them to estimate distinct buyers per period."""
    sketches = monthly_buyer_sketches(read_table(spark, source, DEALS, verify=True))
    return approx_unique_clients(publish(sketches, output, "buyer_sketches"))


def run_approx_client_retention(spark: SparkSession, source: str) -> DataFrame:
    """Estimate buyer retention from each quarter to every later quarter."""
    return approx_client_retention(
        monthly_buyer_sketches(read_table(spark, source, DEALS))
    )


def run_approx_deal_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate deal value quantiles per program and year."""
    return approx_deal_quantiles(*read_tables(spark, source, DEALS, PROGRAMS))


def run_approx_busiest_clients(
    spark: SparkSession, source: str, one_in: int = 1_000
) -> DataFrame:
    """Return each year's heavy-hitter clients by deal count."""
    return find_heavy_hitter_clients(read_table(spark, source, DEALS), one_in)


def run_deal_sample(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    size: int = 500,
    seed: int = 0,
) -> DataFrame:
    """Write a weighted sample of deals as CSV, small enough for a spreadsheet."""
    sample = deal_sample(
        *read_tables(spark, source, DEALS, CLIENTS, verify=True), size, seed
    )
    sample = materialize(sample, "sample")
    publish(sample, output, "deal_sample", "csv")
    return sample
