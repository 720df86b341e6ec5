"""The dashboard's data, precomputed for every period and segment that a viewer can select."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    arrays_zip,
    bool_or,
    col,
    count_if,
    create_map,
    explode,
    expr,
    isnotnull,
    lit,
    posexplode,
    quarter,
    trunc,
    when,
)

from dealmill.analytics.breakdowns import (
    count_funnel_steps,
    top_markets_with_others,
    calculate_program_shares,
)
from dealmill.analytics.cards import card_ratios, revenue_vs_target
from dealmill.analytics.filters import ALL
from dealmill.analytics.latest import feed_columns, newest_first
from dealmill.analytics.retention import client_movement
from dealmill.functions.columns import lookup_value
from dealmill.functions.labels import millions, thousands
from dealmill.functions.measures import (
    outcome_aggregates,
    outcome_rollups,
    tally,
    total,
)
from dealmill.functions.periods import (
    DASHBOARD_PERIODS,
    DEFAULT_AS_OF,
    Period,
    explode_by_period,
    month_key,
    month_start,
)
from dealmill.functions.stages import FUNNEL
from dealmill.operators.joins import (
    left_join_dimensions,
    lookup_join,
    with_dimension_names,
)
from dealmill.operators.rows import top_n, union_by_name
from dealmill.plans.merge import merge_into
from dealmill.plans.warehouse import load_warehouse
from dealmill.schema import CHANGES, DEALS, STAR, TARGETS, TOTAL
from dealmill.session import run_concurrently
from dealmill.sources.scratch import materialize
from dealmill.sources.store import Store, upserts_of
from dealmill.sources.tables import StarSchema, read_tables, read_stored_star

Periods = Mapping[str, Period]

SEGMENT_KEYS = ["segment_type", "segment"]
SELECTION_KEYS = ["period", *SEGMENT_KEYS]
SEGMENT_COLUMNS = ["program", "industry"]
FEED_LENGTH = 10


def refresh_dashboard(
    star: StarSchema,
    targets: DataFrame,
    store: Store,
    year: int,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Overwrite all dashboard panels in a single commit and return the ``cards`` table.

    The year's deals are pre-aggregated by id once, before the segment columns are joined. The
    closed-deal panels share one rollup of that result. Each panel aggregates further before
    exploding its rows into the overlapping periods and segments. Display names are joined only
    for the few deals shown in the latest-deals feed.

    Pass ``profile`` to use it for skewed key detection when it is cheaper to scan than the deals.
    """
    periods = {name: Period.of(year, name) for name in DASHBOARD_PERIODS}
    with store.commit(year=year) as draft:

        def write_aggregate_panels() -> None:
            aggregates = materialize(
                _aggregate_with_segments(star, year), "dashboard-sums"
            )
            closed = materialize(
                _aggregate_closed_by_month(aggregates), "dashboard-months"
            )
            has_wins = (col("won") > 0) & isnotnull("close_date")
            wins = closed.filter(has_wins)
            panels = {
                "cards": _build_cards(closed, aggregates.filter(has_wins), periods),
                "revenue_trend": _build_revenue_trend(closed, periods),
                "top_regions": _build_top_regions(wins, periods),
                "program_mix": _build_program_mix(wins, periods),
                "funnel": _build_funnel(aggregates, periods),
                "monthly_targets": revenue_vs_target(
                    wins.withColumn("deals", col("won")), targets, year
                ),
            }
            draft.replace_all(panels)

        writes = [
            write_aggregate_panels,
            lambda: draft.replace(
                "latest_deals", _build_latest_deals(star, year, periods, profile)
            ),
            lambda: draft.replace(
                "client_movement", client_movement(star.clients, star.deals)
            ),
        ]
        run_concurrently(store.spark, writes)
    return store.read("cards")


def _aggregate_with_segments(star: StarSchema, year: int) -> DataFrame:
    """Aggregate outcomes by client, program, funnel stage, close month and creation quarter.

    Dates outside the year are set to null.
    """
    closes_in_year, created_in_year = (
        Period.of(year).holds(day) for day in ("close_date", "created_at")
    )
    aggregates = (
        star.deals.filter(closes_in_year | created_in_year)
        .groupBy(
            "client_id",
            "program_id",
            when(col("stage").isin(*FUNNEL), col("stage")).alias("stage"),
            when(closes_in_year, month_start("close_date")).alias("close_date"),
            when(created_in_year, trunc("created_at", "quarter")).alias("created_at"),
        )
        .agg(F.count("*").alias("count"), *outcome_aggregates())
    )
    clients = star.clients.select(
        "client_id", "industry", "region", lit(True).alias("is_client")
    )
    with_clients = aggregates.join(clients, "client_id", "left")
    return lookup_join(
        with_clients, _program_names(star), "program_id", "left", spread_by="client_id"
    )


def _aggregate_closed_by_month(aggregates: DataFrame) -> DataFrame:
    """Roll up outcomes by close month, program and industry, and wins by region as well."""
    region = when(col("won") > 0, col("region")).alias("region")
    return (
        aggregates.filter((col("won") + col("lost") > 0) & isnotnull("close_date"))
        .groupBy("close_date", *SEGMENT_COLUMNS, "is_client", region)
        .agg(*outcome_rollups())
    )


def _program_names(star: StarSchema) -> DataFrame:
    return star.programs.select("program_id", col("program_name").alias("program"))


def _build_cards(
    closed: DataFrame, client_wins: DataFrame, periods: Periods
) -> DataFrame:
    monthly = _explode_monthly_by_selection(closed, periods, [], outcome_rollups())
    purchase_flags = [
        bool_or(period.holds("close_date")).alias(name)
        for name, period in periods.items()
    ]
    buyer_counts = (
        _explode_segments(client_wins.filter(isnotnull("client_id")))
        .groupBy(*SEGMENT_KEYS, "client_id")
        .agg(*purchase_flags)
        .groupBy(*SEGMENT_KEYS)
        .agg(*[count_if(name).alias(name) for name in periods])
        .unpivot(SEGMENT_KEYS, list(periods), "period", "buying_clients")
    )
    avg_deal, win_rate = card_ratios()
    return (
        union_by_name([monthly, buyer_counts])
        .groupBy(*SELECTION_KEYS)
        .agg(
            *outcome_rollups(),
            tally("buying_clients").alias("buying_clients"),
            _monthly_series(total, "revenue", periods).alias("revenue_series"),
        )
        .filter(col("won") + col("lost") > 0)
        .select(
            *SELECTION_KEYS,
            "revenue",
            "buying_clients",
            avg_deal,
            win_rate,
            millions("revenue").alias("revenue_label"),
            thousands(avg_deal).alias("avg_deal_label"),
            "revenue_series",
        )
    )


def _build_revenue_trend(closed: DataFrame, periods: Periods) -> DataFrame:
    """Return revenue and win counts for every month of each selection that has a card."""
    period_start = lookup_value(
        "period", {name: period.start for name, period in periods.items()}
    )
    return (
        _explode_monthly_by_selection(closed, periods, [], outcome_rollups())
        .groupBy(*SELECTION_KEYS)
        .agg(
            _monthly_series(total, "revenue", periods).alias("revenue"),
            _monthly_series(tally, "won", periods).alias("deals"),
        )
        .select(
            *SELECTION_KEYS,
            posexplode(arrays_zip("revenue", "deals")).alias("offset", "point"),
        )
        .select(
            *SELECTION_KEYS,
            month_key(add_months(period_start, "offset")).alias("month"),
            "point.*",
        )
    )


def _monthly_series(
    sum_func: Callable[[Column], Column], measure: str, periods: Periods
) -> Column:
    """Aggregate ``measure`` into an array with one sum per month of the selected period."""
    by_month = [
        sum_func(expr(f"if(month(month_year) = {n}, {measure}, null)"))
        for n in range(1, 13)
    ]
    first_month = lookup_value(
        "period", {name: period.start.month for name, period in periods.items()}
    )
    num_months = lookup_value(
        "period", {name: period.length for name, period in periods.items()}
    )
    return F.slice(array(*by_month), first_month, num_months)


def _build_top_regions(wins: DataFrame, periods: Periods) -> DataFrame:
    revenue = total("revenue").alias("revenue")
    monthly = _explode_monthly_by_selection(
        wins.filter("is_client"), periods, ["region"], [revenue]
    )
    return top_markets_with_others(
        monthly.withColumnRenamed("region", "market"), within=SELECTION_KEYS
    )


def _build_program_mix(wins: DataFrame, periods: Periods) -> DataFrame:
    revenue = F.sum(when(col("valued") > 0, col("revenue"))).alias("revenue")
    per_program = (
        _explode_monthly_by_selection(
            wins.filter(isnotnull("program")), periods, [], [revenue]
        )
        .groupBy(*SELECTION_KEYS, col("program").alias("program_name"))
        .agg(F.sum("revenue").cast(TOTAL).alias("revenue"))
    )
    return calculate_program_shares(per_program, SELECTION_KEYS)


def _build_funnel(aggregates: DataFrame, periods: Periods) -> DataFrame:
    count = F.sum("count").alias("count")
    per_stage = _explode_monthly_by_selection(
        aggregates, periods, ["stage"], [count], day="created_at"
    )
    return count_funnel_steps(per_stage, SELECTION_KEYS)


def _build_latest_deals(
    star: StarSchema, year: int, periods: Periods, profile: DataFrame | None
) -> DataFrame:
    """Return the latest ``FEED_LENGTH`` deals for each period and segment.

    Prefiltering to the top N per quarter, program and industry is safe because those candidates
    include the top N of every selection.
    """
    dimensions = {
        "program_id": _program_names(star),
        "rep_id": star.reps.select("rep_id", lit(True).alias("is_rep")),
        "client_id": star.clients.select(
            "client_id", "industry", lit(True).alias("is_client")
        ),
    }
    closes_in_year = Period.of(year).holds("close_date")
    year_deals = star.deals.filter(closes_in_year).drop("notes", "created_at")
    matched = (
        left_join_dimensions(
            year_deals,
            dimensions,
            None if profile is None else profile.filter(closes_in_year),
        )
        .filter("is_rep AND is_client AND program IS NOT NULL")
        .withColumn("qtr", quarter("close_date"))
    )
    candidates = top_n(matched, FEED_LENGTH, newest_first(), ["qtr", *SEGMENT_COLUMNS])
    candidates = materialize(candidates.select(*year_deals.columns), "feed-contenders")
    enriched = with_dimension_names(star._replace(deals=candidates))
    exploded = _explode_segments(explode_by_period(enriched, "close_date", periods))
    latest = top_n(exploded, FEED_LENGTH, newest_first(), SELECTION_KEYS)
    return latest.select(*SELECTION_KEYS, "position", *feed_columns())


def _explode_monthly_by_selection(
    aggregates: DataFrame,
    periods: Periods,
    keys: Sequence[str],
    measures: Sequence[Column],
    day: str = "close_date",
) -> DataFrame:
    """Aggregate monthly ``measures`` by ``keys``, then explode by period and segment.

    The results are partial aggregates, which the caller must still sum per selection.
    """
    monthly = aggregates.groupBy(col(day).alias("month_year"), *SEGMENT_COLUMNS, *keys)
    return _explode_segments(
        explode_by_period(monthly.agg(*measures), "month_year", periods)
    )


def _explode_segments(df: DataFrame) -> DataFrame:
    """Explode each row into its ``all``, ``program`` and ``industry`` segments, skipping nulls."""
    segments = create_map(
        lit("all"), lit(ALL), lit("program"), "program", lit("industry"), "industry"
    )
    return df.select("*", explode(segments).alias(*SEGMENT_KEYS)).filter(
        isnotnull("segment")
    )


def run_dashboard_refresh(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Refresh every panel of the dashboard for every period and segment."""
    targets, *star = read_tables(spark, source, TARGETS, *STAR, verify=True)
    return refresh_dashboard(
        StarSchema(*star), targets, Store.at(spark, output, "dashboard"), as_of.year
    )


def run_warehouse_to_dashboard(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Load the warehouse, merge its change feed, refresh the dashboard, and return the trend."""
    warehouse_store = Store.at(spark, warehouse, "warehouse")
    with warehouse_store.commit() as draft:
        load_warehouse(source, draft)
        base_deals = draft.read(DEALS.name)
        merge_into(draft, draft.read(CHANGES.name))
    dashboard_store = Store.at(spark, output, "dashboard")
    # Skew in the merged deals also shows in the base rows and upserts, which need no join to read.
    profile = union_by_name([base_deals, warehouse_store.read(upserts_of(DEALS.name))])
    refresh_dashboard(
        read_stored_star(warehouse_store),
        warehouse_store.read(TARGETS.name),
        dashboard_store,
        as_of.year,
        profile,
    )

    trend = dashboard_store.read("revenue_trend").filter(col("period") == "FY")
    with_wins = trend.join(
        trend.filter(col("deals") > 0).select(*SEGMENT_KEYS), SEGMENT_KEYS, "left_semi"
    )
    monthly_targets = dashboard_store.read("monthly_targets").select("month", "target")
    target = when(col("segment_type") == "all", col("target")).alias("target")
    return with_wins.join(monthly_targets, "month", "left").select(
        *SEGMENT_KEYS, "month", "revenue", "deals", target
    )
