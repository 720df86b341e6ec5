"""Command-line interface: ``python -m dealmill <command> ...``.

Each runnable query and job is a subcommand whose options come from its function's parameters.
Additional subcommands operate on a database, CSV files, landing directories and an existing
warehouse.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from dealmill.catalog import discover_jobs
from dealmill.plans.extracts import csv_to_report
from dealmill.plans.merge import compact_deals
from dealmill.plans.warehouse import import_tables
from dealmill.schema import CLIENTS, DEALS, TARGETS, Table
from dealmill.session import build_session
from dealmill.sources.database import Database
from dealmill.sources.extracts import read_extract_files
from dealmill.sources.scratch import scratch_scope
from dealmill.sources.store import Store, publish
from dealmill.sources.tables import read_tables
from dealmill.streaming.activity import DailyActivity, LeadConversion, StageMoves
from dealmill.streaming.deals import DealUpsert, StalledDeals
from dealmill.streaming.extracts import ExtractIngest
from dealmill.streaming.feeds import stream_changes, stream_extracts
from dealmill.streaming.kpis import MonthlyKpis, RegionFunnel

CONVERTERS = {"int": int, "float": float, "date": date.fromisoformat}


def import_database(
    spark: SparkSession,
    output: str,
    dialect: str = "mysql",
    connections: int = 8,
    client_table: str = "clients",
) -> DataFrame:
    """Import the base tables from the database set by DB_HOST, DB_NAME, DB_USER and DB_PASS."""
    database = Database.from_environment(dialect)
    return import_tables(
        database, Store(spark, output), connections, {CLIENTS: client_table}
    ).deals


def load_csv(
    spark: SparkSession, files: str, output: str, as_of: date, multi_line: bool = False
) -> DataFrame:
    """Load CSV extract files into a new star schema and report the year's revenue.

    Use --multi-line for files from deals_csv_export, whose records may span lines.
    """
    lines = read_extract_files(spark, files, multi_line)
    return csv_to_report(lines, Store(spark, output), as_of.year, any_id=multi_line)


def compact(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compact merged changes into the warehouse's deals table and list superseded directories."""
    superseded = lit(compact_deals(Store(spark, warehouse))).cast("array<string>")
    return spark.range(1).select(explode(superseded).alias("superseded_folder"))


def follow(
    spark: SparkSession,
    job: str,
    landing: str,
    output: str,
    as_of: date,
    source: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Run a stream_* job on a landing directory.

    Trigger at --interval if given; otherwise process all available data and stop.
    """
    store = Store(spark, output)

    def read_source(*tables: Table) -> list[DataFrame]:
        if not source:
            raise SystemExit(
                f"{job} starts from stored tables; name their folder with --source"
            )
        return read_tables(spark, source, *tables, verify=True)

    job_factories = {
        "stream_csv_ingest": lambda: ExtractIngest(store),
        "stream_daily_activity": lambda: DailyActivity(store),
        "stream_deal_upsert": lambda: DealUpsert(store, *read_source(DEALS)),
        "stream_lead_conversion": lambda: LeadConversion(store),
        "stream_monthly_kpis": lambda: MonthlyKpis(store, *read_source(DEALS, TARGETS)),
        "stream_region_funnel": lambda: RegionFunnel(
            store, *read_source(CLIENTS), as_of.year
        ),
        "stream_stage_moves": lambda: StageMoves(store),
        "stream_stalled_deals": lambda: StalledDeals(store),
    }
    if job not in job_factories:
        raise SystemExit(f"unknown job {job!r}; choose from {', '.join(job_factories)}")
    streaming_job = job_factories[job]()
    read_stream = (
        stream_extracts if isinstance(streaming_job, ExtractIngest) else stream_changes
    )
    if interval:
        streaming_job.start(read_stream(spark, landing), interval).awaitTermination()
    return streaming_job.drain(read_stream(spark, landing))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="dealmill", description="Sales analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    extra_commands = {
        func.__name__: func for func in (import_database, load_csv, compact, follow)
    }
    for name, function in sorted({**discover_jobs(), **extra_commands}.items()):
        help_text = inspect.getdoc(function)
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        _add_parameters(subparser, function)
        subparser.add_argument(
            "--master", help="Spark master, if not run through spark-submit"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
        subparser.add_argument(
            "--save", help="also publish the whole result in this folder"
        )
        subparser.set_defaults(function=function)
    return parser


def _add_parameters(subparser: argparse.ArgumentParser, function: Callable) -> None:
    for parameter in list(inspect.signature(function).parameters.values())[1:]:
        default = date.today() if parameter.name == "as_of" else parameter.default
        option = f"--{parameter.name.replace('_', '-')}"
        if default is parameter.empty:
            subparser.add_argument(parameter.name)
        elif default is False:
            subparser.add_argument(option, action="store_true")
        else:
            subparser.add_argument(
                option,
                type=CONVERTERS.get(parameter.annotation, str),
                default=default,
                help="(default: %(default)s)",
            )


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    command, function, master, num_rows, save_dir = (
        options.pop(key) for key in ("command", "function", "master", "show", "save")
    )
    with scratch_scope():
        result = function(build_session(master), **options)
        if save_dir:
            result = publish(result, save_dir, command)
        result.show(num_rows, truncate=60)
