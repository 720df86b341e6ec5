"""Views that expose the deal data to BI tools and SQL users.

The views are defined in SQL over file paths, so Spark lists the files on every read. Views over a
job's output also read the latest manifest each time and scan only the parts it lists. They
therefore show all committed writes and no uncommitted ones, in any session, without republishing.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dealmill.functions.stages import WON
from dealmill.operators.rows import empty_dataframe
from dealmill.plans.merge import merge_changes
from dealmill.schema import CHANGES, CLIENTS, DEALS, PROGRAMS, Table
from dealmill.session import run_concurrently
from dealmill.sources.files import Folder
from dealmill.sources.scratch import materialize
from dealmill.sources.store import EMPTY_PART, PART_COLUMN, Store, upserts_of
from dealmill.sources.tables import parquet_path, read_tables

SUMMARY_VIEW = "vw_kpi_summary"
TABLE_VIEWS = {table.name: table for table in (DEALS, CLIENTS, PROGRAMS)}

SUMMARY_DEFINITION = """
    WITH client_quarters AS (
        SELECT trunc(close_date, 'quarter') AS first_day, client_id,
               count(*) AS wins, count(deal_value) AS valued, sum(deal_value) AS revenue
        FROM {deals}
        WHERE stage = '{won}'
        GROUP BY ALL
    )
    SELECT year(first_day) AS yr,
           quarter(first_day) AS qtr,
           sum(wins) AS deals_won,
           CAST(sum(revenue) AS DECIMAL(22, 2)) AS total_revenue,
           CAST(try_divide(total_revenue, sum(valued)) AS DECIMAL(16, 6)) AS avg_deal_size,
           count(client_id) AS unique_clients
    FROM client_quarters
    GROUP BY first_day
"""


def publish_session_views(spark: SparkSession, source: str) -> str:
    """Create temporary views for the tables and quarterly summary; return the summary view's name."""
    return _create_views(spark, source, "TEMPORARY VIEW", prefix="")


def publish_catalog_views(spark: SparkSession, source: str, database: str) -> str:
    """Create persistent table and summary views in a catalog database, visible to other sessions."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    return _create_views(
        spark, source, "VIEW", prefix=f"{_quote_identifier(database)}."
    )


def _create_views(spark: SparkSession, source: str, view_type: str, prefix: str) -> str:
    store = Store(spark, Folder(spark, str(source)).full_path())
    base_views = {
        name: _current_rows_sql(store, table) for name, table in TABLE_VIEWS.items()
    }
    derived_views = {
        "clients": f"SELECT * FROM {prefix}{CLIENTS.name}",
        SUMMARY_VIEW: SUMMARY_DEFINITION.format(deals=f"{prefix}deals", won=WON),
    }
    for views in (base_views, derived_views):
        statements = [
            f"CREATE OR REPLACE {view_type} {prefix}{name} AS {sql}"
            for name, sql in views.items()
        ]
        run_concurrently(
            spark, [partial(spark.sql, statement) for statement in statements]
        )
    return prefix + SUMMARY_VIEW


def _current_rows_sql(store: Store, table: Table) -> str:
    """Build the SQL equivalent of ``read_table``."""
    columns, key = ", ".join(table.columns), table.key
    if table.name not in store:
        return f"SELECT {columns} FROM parquet.{_quote_identifier(parquet_path(store.root, table))}"
    base_sql = f"""
        WITH manifest AS (
            SELECT max_by(value, lpad(_metadata.file_name, 24, '0')) AS json
            FROM text.{_quote_identifier(f"{store.root}/_commits/*.json")}
        )
        SELECT {columns} FROM ({_manifest_parts_sql(store, table.name)})
    """
    if table is not DEALS:
        return base_sql

    # Write an empty placeholder: Spark cannot query a path with no files, and there are no upserts
    # until the first merge.
    metadata_columns = {"deleted": lit(False), "version": lit(0)}
    empty_upserts = empty_dataframe(store.spark, table.schema).withColumns(
        metadata_columns
    )
    empty_upserts.write.parquet(
        f"{store.root}/{upserts_of(table.name)}/{EMPTY_PART}", mode="ignore"
    )
    upserts_sql = _manifest_parts_sql(store, upserts_of(table.name))
    return f"""
        {base_sql} LEFT ANTI JOIN ({upserts_sql}) USING ({key})
        UNION ALL
        SELECT {key}, {", ".join(f"newest.{name}" for name in table.columns[1:])}
        FROM (SELECT {key}, max_by(struct(*), version) AS newest FROM ({upserts_sql}) GROUP BY {key})
        WHERE NOT newest.deleted
    """


def _manifest_parts_sql(store: Store, name: str) -> str:
    parts_expr = (
        f"from_json(get_json_object(json, '$.tables.{name}.parts'), 'array<string>')"
    )
    return f"""
        SELECT * FROM parquet.{_quote_identifier(f"{store.root}/{name}")}
        WHERE array_contains(
            (SELECT {parts_expr} FROM manifest), concat('{name}/{PART_COLUMN}=', `{PART_COLUMN}`))
    """


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def run_kpi_summary_view(
    spark: SparkSession, source: str, database: str | None = None
) -> DataFrame:
    """Publish the views for BI tools and query the quarterly summary view."""
    if database:
        view = publish_catalog_views(spark, source, database)
    else:
        view = publish_session_views(spark, source)
    return spark.sql(f"SELECT * FROM {view}")


def run_warehouse_live_views(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    database: str = "deal_warehouse",
) -> DataFrame:
    """Publish warehouse views once and query the summary before and after merging the change feed."""
    changes, *source_tables = read_tables(
        spark, source, CHANGES, *TABLE_VIEWS.values(), verify=True
    )
    store = Store.at(spark, output, "live-warehouse")
    with store.commit() as draft:
        draft.replace_all(
            {
                name: df
                for name, df in zip(TABLE_VIEWS, source_tables)
                if name not in store
            }
        )
    view = publish_catalog_views(spark, store.root, database)
    before_merge = materialize(
        spark.sql(f"SELECT 'before' AS reading, * FROM {view}"), "first-reading"
    )
    merge_changes(store.read(DEALS.name), changes, store)
    return before_merge.union(spark.sql(f"SELECT 'after' AS reading, * FROM {view}"))
