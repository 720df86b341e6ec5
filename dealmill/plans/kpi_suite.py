"""Publish the full KPI suite as stored tables with control totals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from dealmill.analytics import kpis
from dealmill.functions.measures import total
from dealmill.functions.periods import DEFAULT_AS_OF
from dealmill.operators.rows import literal_rows, union_by_name
from dealmill.schema import TOTAL
from dealmill.sources.scratch import cached
from dealmill.sources.store import Store
from dealmill.sources.tables import StarSchema, read_star


def publish_kpi_suite(star: StarSchema, store: Store, year: int) -> DataFrame:
    """Write the eight KPI tables in a single commit and return their ``manifest``.

    The manifest has each table's row count and the sum of its main measure, both computed from
    the written data, so that consumers can reconcile their own copies.
    """
    deals, clients, programs, reps = star
    wins = kpis.wins_by_program_and_month(deals).repartition(1)
    suite = {
        "monthly_revenue": (kpis.monthly_revenue(wins, year), "total_revenue"),
        "program_share": (kpis.program_share(wins, programs), "revenue"),
        "top_regions": (kpis.top_regions(deals, clients), "revenue"),
        "stage_funnel": (kpis.stage_funnel(deals, year), "stage_value"),
        "rep_win_rate": (kpis.rep_win_rate(deals, reps), "total_revenue"),
        "mom_growth": (kpis.mom_growth(wins), "revenue"),
        "kpi_summary_view": (kpis.kpi_summary(deals), "total_revenue"),
        "new_clients": (kpis.new_clients(clients), "new_clients"),
    }
    with cached(wins), store.commit() as draft:
        written = draft.replace_all({name: df for name, (df, _) in suite.items()})
        measure_dfs = [
            written[name].select(
                lit(name).alias("dataset"),
                lit(1).alias("row"),
                col(measure).cast(TOTAL).alias("measure"),
            )
            for name, (_, measure) in suite.items()
        ]
        manifest = (
            union_by_name(
                [
                    *measure_dfs,
                    literal_rows(store.spark, [{"dataset": name} for name in suite]),
                ]
            )
            .groupBy("dataset")
            .agg(
                count("row").alias("row_count"), total("measure").alias("control_total")
            )
        )
        return draft.replace("manifest", manifest)


def run_kpi_suite_publish(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish the full KPI suite and return a manifest with control totals."""
    star = read_star(spark, source, verify=True)
    return publish_kpi_suite(star, Store.at(spark, output, "kpis"), as_of.year)
