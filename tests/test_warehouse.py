"""Test that all readers see the current deal table: merges, maintenance, views and dashboard."""

import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from dealmill.functions.stages import LOST, WON
from dealmill.plans import dashboard, views
from dealmill.schema import CHANGES, CLIENTS, DEALS, PROGRAMS, REPS
from dealmill.sources.store import Store
from tests.helpers import (
    assert_same_rows,
    rows_scanned_by,
    make_table_df,
    collect_tuples,
    write_source_tables,
    write_rows,
)


def make_won_deal(deal_id, year=2024):
    close_date = date(year, 5, 1)
    return {
        "deal_id": deal_id,
        "stage": WON,
        "close_date": close_date,
        "deal_value": Decimal(1),
    }


def edit(day, op="update", **deal_fields):
    timestamp = datetime(2025, 1, day)
    return {
        "change_id": day,
        "op": op,
        "changed_at": timestamp,
        "received_at": timestamp,
        **deal_fields,
    }


@pytest.fixture
def store(spark, tmp_path):
    """Return a warehouse store with two won deals in 2024 and one in 2023."""
    seed_data = {
        DEALS: [make_won_deal(1), make_won_deal(2), make_won_deal(3, 2023)],
        CLIENTS: [],
        PROGRAMS: [],
    }
    store = Store(spark, tmp_path)
    with store.commit() as txn:
        txn.replace_all(
            {
                table.name: make_table_df(spark, table, rows)
                for table, rows in seed_data.items()
            }
        )
    return store


def count_won_deals(session, view_name):
    return session.sql(f"SELECT sum(deals_won) FROM {view_name}").first()[0]


def test_views_reflect_new_files_without_republishing(spark, tmp_path):
    for table in (CLIENTS, PROGRAMS):
        write_rows(tmp_path / f"{table.name}.parquet", table, [])
    write_rows(tmp_path / "deals.parquet" / "a.parquet", DEALS, [make_won_deal(1)])
    session = spark.newSession()
    view_names = [
        views.publish_session_views(session, tmp_path),
        views.publish_catalog_views(session, tmp_path, "plain_files"),
    ]
    assert [count_won_deals(session, name) for name in view_names] == [1, 1]
    write_rows(
        tmp_path / "deals.parquet" / "b.parquet",
        DEALS,
        [make_won_deal(2), make_won_deal(3)],
    )
    assert [count_won_deals(session, name) for name in view_names] == [3, 3]


def test_dashboard_pipeline_shares_deal_scans(spark, tmp_path):
    session, num_deals = spark.newSession(), 4_000
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    rows_by_table = {
        DEALS: [
            {**make_won_deal(n), "client_id": n, "program_id": 1, "rep_id": 1}
            for n in range(num_deals)
        ],
        CLIENTS: [
            {"client_id": n, "client_name": f"Firm {n}"} for n in range(num_deals)
        ],
        PROGRAMS: [{"program_id": 1, "program_name": "Audit"}],
        REPS: [{"rep_id": 1}],
        CHANGES: [edit(1, "delete", deal_id=1)],
    }
    source_dir = write_source_tables(tmp_path, rows_by_table)
    rows_scanned = rows_scanned_by(
        session, lambda: dashboard.run_warehouse_to_dashboard(session, source_dir)
    )
    assert rows_scanned < 20 * num_deals


def test_dashboard_pipeline_counts_null_unmatched_and_duplicate_ids(either, tmp_path):
    def make_deal(deal_id, client_id, program_id=1, rep_id=1, **overrides):
        foreign_keys = {
            "client_id": client_id,
            "program_id": program_id,
            "rep_id": rep_id,
        }
        return {**make_won_deal(deal_id), **foreign_keys, **overrides}

    rows_by_table = {
        DEALS: [
            *[make_deal(1, 1)] * 2,
            make_deal(2, None, None, None),
            make_deal(3, None, rep_id=9),
            make_deal(4, 9, program_id=9),
            make_deal(5, 9, deal_value=None),
            make_deal(6, 2, stage=LOST),
            make_deal(None, 1),
        ],
        CLIENTS: [
            *[{"client_id": 1, "client_name": "Twice", "region": "East"}] * 2,
            {"client_id": 2, "client_name": "No wins", "region": "West"},
            {"client_id": 9},
        ],
        PROGRAMS: [{"program_id": 1, "program_name": "Audit"}],
        REPS: [{"rep_id": 1}],
    }
    warehouse_dir = tmp_path / "warehouse"
    output_dir = tmp_path / "dashboard"
    source_dir = write_source_tables(tmp_path / "book", rows_by_table)
    trend_df = dashboard.run_warehouse_to_dashboard(
        either, source_dir, warehouse_dir, output_dir
    )

    wins_df = trend_df.filter("deals > 0").select("segment", "revenue", "deals")
    assert_same_rows(wins_df, [("All", 7, 8), ("Audit", 5, 6)])
    regions_df = (
        Store(either, output_dir).read("top_regions").filter("segment_type = 'all'")
    )
    assert collect_tuples(regions_df.select("market", "revenue")) == [("East", 4)]
    assert_same_rows(
        Store(either, warehouse_dir).read("load_report"),
        [
            (DEALS.name, 8, 7, 1, 3, 6),
            (CLIENTS.name, 4, 3, 1, 0, None),
            (PROGRAMS.name, 1, 1, 0, 0, None),
            (REPS.name, 1, 1, 0, 0, None),
        ],
    )
