"""Publish the weekly sales report and backfill missed reports."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, greatest, lit, next_day, year

from dealmill.analytics import report
from dealmill.analytics.kpis import wins_by_program_and_month
from dealmill.analytics.latest import recent_deals
from dealmill.functions.measures import outcome_aggregates
from dealmill.functions.periods import DEFAULT_AS_OF, Period
from dealmill.functions.ratios import ratio, win_rate
from dealmill.functions.stages import is_closed
from dealmill.operators.changes import corrections
from dealmill.operators.rows import sum_by_key, literal_rows, union_by_name
from dealmill.schema import AMOUNT, CHANGES, DEALS, ID, TEXT, TOTAL
from dealmill.session import run_concurrently
from dealmill.sources.scratch import cached, materialize, scratch_path
from dealmill.sources.store import Store
from dealmill.sources.tables import StarSchema, read_star, read_tables

REPORT_HOUR = 8
MONDAY_HEADLINE = "monday_headline"

# Schema of the long-format overview table, and each section's overview-to-source column mapping.
OVERVIEW_FIELDS = dict(
    ref_id=ID, label=TEXT, detail=TEXT, revenue=TOTAL, deals=ID, figure=TOTAL
)
SECTIONS = {
    "summary": dict(revenue="total_revenue", deals="total_deals", figure="avg_deal"),
    "monthly": dict(label="month", revenue="revenue", deals="deals"),
    "program": dict(
        label="program_name", revenue="revenue", deals="deals", figure="avg_deal"
    ),
    "region": dict(label="region", detail="state", revenue="revenue", deals="deals"),
    "rep": dict(
        ref_id="rep_id", label="rep", revenue="revenue", deals="won", figure="win_rate"
    ),
    "recent": dict(
        ref_id="deal_id", label="client_name", detail="program", revenue="deal_value"
    ),
}


def get_report_store(spark: SparkSession, output: str, report_date: date) -> Store:
    """Return the store for a report date. Each date has its own independent store."""
    return Store(spark, f"{output}/report_date={report_date}")


def publish_report(
    star: StarSchema,
    output: str,
    report_date: date | None = None,
    file_format: str = "parquet",
) -> Store:
    """Publish the six datasets and their ``row_counts`` for ``report_date`` (default: today)."""
    report_date = report_date or date.today()
    deals, clients, programs, reps = star
    store = get_report_store(deals.sparkSession, output, report_date)
    wins = wins_by_program_and_month(deals).repartition(1)
    datasets = {
        "monthly": report.report_monthly(wins, report_date.year),
        "program": report.report_programs(wins, programs),
        "region": report.report_regions(deals, clients),
        "rep": report.report_reps(deals, reps),
        "recent": recent_deals(deals, clients, programs)
        .orderBy("position")
        .drop("position"),
    }
    with cached(wins), store.commit() as draft:
        written = draft.replace_all(datasets, file_format)
        summary = report.build_executive_summary(written["monthly"], report_date)
        written["summary"] = draft.replace("summary", summary, file_format)
        row_labels = [
            df.select(lit(name).alias("dataset")) for name, df in written.items()
        ]
        placeholder_rows = literal_rows(
            store.spark, [{"dataset": name} for name in written]
        )
        grouped = union_by_name([*row_labels, placeholder_rows]).groupBy("dataset")
        row_counts = grouped.agg((count("*") - 1).alias("row_count"))
        draft.replace("row_counts", row_counts, file_format)
    return store


def read_overview(store: Store) -> DataFrame:
    """Union a published report's datasets into one table, labeled by ``section``."""
    return union_by_name(
        store.read(section).select(
            lit(section).alias("section"),
            *[
                (col(mapping[name]) if name in mapping else lit(None))
                .cast(dtype)
                .alias(name)
                for name, dtype in OVERVIEW_FIELDS.items()
            ],
        )
        for section, mapping in SECTIONS.items()
    )


def list_mondays(first: date, last: date) -> list[date]:
    """Return the Mondays between ``first`` and ``last``, inclusive."""
    start = first + timedelta(days=-first.weekday() % 7)
    return [
        start + timedelta(days=offset)
        for offset in range(0, (last - start).days + 1, 7)
    ]


def compute_monday_headlines(
    deals: DataFrame, changes: DataFrame, report_dates: list[date]
) -> DataFrame:
    """Compute point-in-time yearly totals as of each Monday's report cutoff.

    All dates are computed in one pass, by adding the ``corrections`` received before each cutoff
    to the baseline totals.
    """
    first, last = min(report_dates), max(report_dates)
    arrival_day = (col("received_at") - lit(timedelta(hours=REPORT_HOUR))).cast("date")
    effective_date = greatest(next_day(arrival_day, "Mon"), lit(first))
    received_changes = changes.withColumn("step", effective_date).filter(
        col("step") <= last
    )

    columns = ["stage", "close_date", "deal_value"]
    baseline = deals.select(lit(first).alias("step"), lit(1).alias("sign"), *columns)
    years = Period(date(first.year, 1, 1), 12 * (last.year - first.year + 1))
    totals = (
        union_by_name([baseline, corrections(deals, received_changes, columns)])
        .filter(is_closed() & years.holds("close_date"))
        .groupBy("step", year("close_date").alias("yr"))
        .agg(*outcome_aggregates("sign"))
        .withColumn("report_date", explode(lit(report_dates)))
        .filter(
            (col("step") <= col("report_date")) & (col("yr") == year("report_date"))
        )
        .drop("step", "yr")
    )
    date_spine = literal_rows(
        deals.sparkSession, [{"report_date": day} for day in report_dates]
    )
    return sum_by_key(union_by_name([totals, date_spine]), ["report_date"]).select(
        "report_date",
        col("revenue").alias("total_revenue"),
        col("won").alias("total_deals"),
        ratio("revenue", greatest("won", lit(1)), AMOUNT).alias("avg_deal"),
        win_rate().alias("win_rate_pct"),
    )


def backfill_headlines(
    deals: DataFrame, changes: DataFrame, output: str, first: date, last: date
) -> DataFrame:
    """Publish any missing Monday headlines and return all headlines in the date range."""
    spark = deals.sparkSession
    stores = {
        day: get_report_store(spark, output, day) for day in list_mondays(first, last)
    }
    if not stores:
        raise ValueError(f"there is no Monday from {first} to {last}")
    missing_days = [
        day for day, store in stores.items() if MONDAY_HEADLINE not in store
    ]
    if missing_days:
        headlines = materialize(
            compute_monday_headlines(deals, changes, missing_days), "headlines"
        )

        def publish_week(day: date) -> None:
            with stores[day].commit() as draft:
                draft.replace(
                    MONDAY_HEADLINE, headlines.filter(col("report_date") == day)
                )

        run_concurrently(spark, [partial(publish_week, day) for day in missing_days])
    return union_by_name(store.read(MONDAY_HEADLINE) for store in stores.values())


def run_weekly_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish the weekly report for ``as_of`` and return its overview table."""
    star = read_star(spark, source, verify=True)
    output = output or scratch_path(spark, "reports")
    return read_overview(publish_report(star, output, as_of, file_format))


def run_weekly_report_catch_up(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    first: date = DEFAULT_AS_OF,
    last: date = DEFAULT_AS_OF + timedelta(weeks=13),
) -> DataFrame:
    """Backfill the Monday headlines missed during an outage."""
    deals, changes = read_tables(spark, source, DEALS, CHANGES, verify=True)
    return backfill_headlines(
        deals, changes, output or scratch_path(spark, "reports"), first, last
    )
