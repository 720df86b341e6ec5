"""Tests for batch job outputs, failure recovery and idempotency."""

import gzip
from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from dealmill.analytics import breakdowns, filters, kpis, latest, quality
from dealmill.cli import load_csv
from dealmill.functions.stages import WON
from dealmill.operators.changes import apply_changes
from dealmill.plans import (
    dashboard,
    extracts,
    kpi_suite,
    snapshot,
    weekly_report,
)
from dealmill.schema import (
    CHANGES,
    CLIENTS,
    DEALS,
    FLAT_DEALS,
    MONTHLY_KPIS,
    PROGRAMS,
    REPS,
    SIGNUPS,
)
from dealmill.sources.store import Store, upserts_of
from dealmill.sources.tables import read_star, read_tables
from dealmill.sql_files import load_sql
from tests.helpers import (
    assert_same_rows,
    physical_plan,
    read_rows,
    run_sql,
    make_table_df,
    collect_tuples,
    write_source_tables,
)


def test_normalization_assigns_one_id_per_entity(either, awkward_book, tmp_path):
    result = extracts.run_extract_normalize(either, awkward_book, tmp_path)
    _, merged = run_sql(awkward_book, load_sql("plans", "extract_upsert"))
    expected = [(row[0], *row[2:]) for row in merged if row[1] != "kept"]
    assert_same_rows(result.drop("client_id", "program_id", "rep_id"), expected)

    store = Store(either, tmp_path)
    for table, natural_key in extracts.NATURAL_KEYS.items():
        key_map = set(collect_tuples(result.select(table.key, *natural_key)))
        assert (
            len(key_map)
            == len({row[0] for row in key_map})
            == len({row[1:] for row in key_map})
        )
        assert all((row[0] is None) == (row[1] is None) for row in key_map)
        keys = collect_tuples(store.read(table.name).select(table.key))
        assert len(keys) == len(set(keys))
    assert result.filter(col("program") == "Plumbline Audit").first().program_id == 1
    defaults = store.read(CLIENTS.name).select("country", "is_active", "created_at")
    assert set(collect_tuples(defaults)) == {("USA", True, None)}
    null_id_count = sum(
        row["deal_id"] is None for row in read_rows(awkward_book, FLAT_DEALS)
    )
    assert store.read("quarantine").count() == null_id_count


def test_upsert_preserves_matching_ids_and_is_idempotent(spark, tmp_path):
    tables = {
        CLIENTS: [{"client_id": key, "client_name": "Twin"} for key in (1, 2)],
        DEALS: [
            {
                "deal_id": 1,
                "client_id": 2,
                "notes": "kept",
                "created_at": date(2024, 1, 1),
            },
            {"deal_id": 2, "client_id": 90_000},
        ],
        FLAT_DEALS: [
            {"row_id": 1, "deal_id": 1, "client_name": "Twin", "stage": "lead"},
            {"row_id": 2, "deal_id": 2},
            {"row_id": 3, "deal_id": 3, "client_name": "Twin"},
            {"row_id": 4, "deal_id": 4, "client_name": "Fresh"},
        ],
    }
    source = write_source_tables(tmp_path / "in", tables)
    output = tmp_path / "out"
    actions = dict(
        extracts.run_extract_upsert(spark, source, output)
        .select("deal_id", "action")
        .collect()
    )
    assert actions == {1: "updated", 2: "unchanged", 3: "inserted", 4: "inserted"}
    first_run = read_star(spark, output)
    deal1, deal2, deal3, deal4 = sorted(first_run.deals.collect())
    assert (deal1.client_id, deal1.stage) == (2, "Lead")
    assert (deal1.notes, deal1.created_at) == ("kept", date(2024, 1, 1))
    assert (deal2.client_id, deal3.client_id) == (
        90_000,
        1,
    ) and deal4.client_id > 90_000

    extracts.run_extract_upsert(spark, source, output)
    for before, after in zip(first_run, read_star(spark, output)):
        assert_same_rows(after, before)
    assert Store(spark, output).read(upserts_of(DEALS.name)).count() == 3


def test_export_round_trips_names_with_special_characters(spark, tmp_path):
    names = ["two\nlines", "cr\rand\r\nboth\n", ' "a", \\"b\\" \\', "#x\t"]
    names += ["\ufeffÜ 漢", "null", "\n"]
    sale = {
        "stage": "closed  won",
        "close_date": date(2024, 5, 1),
        "deal_value": Decimal("0.01"),
    }
    tables = {
        CLIENTS: [
            {"client_id": n, "client_name": name} for n, name in enumerate(names)
        ],
        REPS: [{"rep_id": n, "full_name": name} for n, name in enumerate(names)],
        DEALS: [
            {"deal_id": n - 3, "client_id": n, "rep_id": n, **sale} for n in range(8)
        ],
    }
    source = write_source_tables(tmp_path / "in", tables)
    output = tmp_path / "out"
    expected = [(n - 3, name, name, WON) for n, name in enumerate([*names, None])]
    for _ in range(2):
        result = extracts.run_extract_reload(spark, source, output)
        assert_same_rows(
            result.select("deal_id", "client_name", "rep", "stage"), expected
        )

    (export_dir,) = Store(spark, output).folders("deal_extract")
    report = load_csv(
        spark, export_dir, tmp_path / "again", date(2024, 6, 1), multi_line=True
    )
    assert collect_tuples(report.select("revenue", "deals")) == [(Decimal("0.08"), 8)]
    truncated_deals = read_star(spark, source).deals.limit(1)
    with pytest.raises(extracts.ControlTotalMismatch):
        extracts.load_export(
            spark, export_dir, tmp_path / "short", expected=truncated_deals
        )
    assert Store(spark, tmp_path / "short").version == 0


@pytest.mark.parametrize("resent", [0, 2])
def test_deduplication_does_not_shuffle_unique_deals(spark, tmp_path, resent):
    rows = [{"row_id": n, "deal_id": n % 9, "rep": f"r{n}"} for n in range(9 + resent)]
    df = spark.read.parquet(
        f"{write_source_tables(tmp_path, {FLAT_DEALS: rows})}/flat_deals.parquet"
    )
    result = extracts.get_latest_records(df, "row_id")
    assert "hashpartitioning" not in physical_plan(result)
    expected = [(n % 9, f"r{n}") for n in range(resent, 9 + resent)]
    assert_same_rows(result.select("deal_id", "rep"), expected)


def test_reload_writes_gzip_compressed_export(spark, tmp_path):
    source = write_source_tables(tmp_path / "in", {DEALS: [{"deal_id": 1}]})
    assert extracts.run_extract_reload(spark, source, tmp_path / "out").count() == 1
    (part_file,) = (tmp_path / "out" / "deal_extract").rglob("part-*")
    assert gzip.decompress(part_file.read_bytes()).decode().splitlines()[1:] == [
        "1,,,,,,,,,"
    ]


def change(change_id, deal_id, day, op="update", arrived=None, **values):
    times = {
        "changed_at": datetime(2025, 1, day),
        "received_at": datetime(2025, 1, arrived or day),
    }
    return {"change_id": change_id, "deal_id": deal_id, "op": op, **times, **values}


def test_refresh_writes_only_affected_months(spark, tmp_path):
    def make_win(month):
        return {
            "client_id": 1,
            "stage": WON,
            "deal_value": Decimal(5),
            "close_date": date(2024, month, 9),
        }

    deals = make_table_df(
        spark, DEALS, [{"deal_id": m, **make_win(m)} for m in (2, 3, 4)]
    )
    clients = make_table_df(
        spark,
        CLIENTS,
        [{"client_id": 1, "is_active": False, "created_at": date(2024, 1, 1)}],
    )
    changes = make_table_df(
        spark,
        CHANGES,
        [change(1, 4, 3, "delete"), change(2, 4, 2, arrived=7, **make_win(6))],
    )
    store = Store(spark, tmp_path)
    result = snapshot.refresh_snapshot(deals, clients, changes, store)

    assert_same_rows(
        result.select("kpi_id", "churned"), [(202401, 0), (202402, 0), (202403, 1)]
    )
    written = store.read(snapshot.MONTH_VERSIONS).filter("version > 1")
    assert_same_rows(written.select("version", F.month("month_year")), [(2, 3), (2, 4)])
    assert list(store.notes["weeks_applied"]) == ["2024-12-30", "2025-01-06"]
    snapshot.refresh_snapshot(deals, clients, changes, store)
    assert store.version == 3


def test_refresh_applies_late_arriving_changes(spark, tmp_path):
    def make_win(month, value):
        return {
            "stage": WON,
            "deal_value": Decimal(value),
            "close_date": date(2025, month, 9),
        }

    deals = make_table_df(spark, DEALS, [])
    clients = make_table_df(spark, CLIENTS, [])
    feed = [
        change(1, 1, 20, **make_win(2, 200)),
        change(2, 1, 20, **make_win(3, 900)),
        change(3, 2, 2, **make_win(4, 50)),
        change(4, 1, 3, **make_win(5, 7)),
    ]
    totals = [[(202502, 200)], [(202503, 900)], *[[(202503, 900), (202504, 50)]] * 2]
    for num_received, expected in enumerate(totals, start=1):
        changes = make_table_df(spark, CHANGES, feed[:num_received])
        snapshot.refresh_snapshot(deals, clients, changes, Store(spark, tmp_path))
        stored = Store(spark, tmp_path).read(MONTHLY_KPIS.name)
        assert stored.columns == MONTHLY_KPIS.columns
        assert_same_rows(stored.select("kpi_id", "total_revenue"), expected)


def test_refresh_resumes_after_failure_and_from_partial_week(
    spark, awkward_book, tmp_path, stop_at_commit
):
    deals, clients, changes = read_tables(spark, awkward_book, DEALS, CLIENTS, CHANGES)
    early_changes = changes.filter("received_at < timestamp_ntz'2025-02-05 00:00:00'")
    with stop_at_commit(4):
        snapshot.refresh_snapshot(deals, clients, early_changes, Store(spark, tmp_path))
    assert len(Store(spark, tmp_path).notes["weeks_applied"]) == 2
    for feed in (early_changes, changes):
        result = snapshot.refresh_snapshot(deals, clients, feed, Store(spark, tmp_path))
        assert_same_rows(
            result, snapshot.build_monthly_snapshot(apply_changes(deals, feed), clients)
        )


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_dated_report_publish_is_atomic(
    spark, small_book, tmp_path, stop_at_commit, file_format
):
    star = read_star(spark, small_book)
    report_date = date(2024, 12, 30)
    store = weekly_report.publish_report(star, tmp_path, report_date, file_format)
    counts = dict(store.read("row_counts").collect())
    assert counts == {name: store.read(name).count() for name in weekly_report.SECTIONS}
    assert (counts["summary"], counts["region"], counts["recent"]) == (1, 8, 20)
    assert {"region", "close_date", "stage"} < set(store.read("recent").columns)
    assert store.read("monthly").first().month == "Jan 2024"

    with stop_at_commit():
        weekly_report.publish_report(star, tmp_path)
    assert not weekly_report.get_report_store(spark, tmp_path, date.today()).tables
    assert (
        weekly_report.get_report_store(spark, tmp_path, report_date).tables
        == store.tables
    )


def test_backfill_skips_completed_weeks(spark, awkward_book, tmp_path, stop_at_commit):
    with stop_at_commit(6):
        weekly_report.run_weekly_report_catch_up(spark, awkward_book, tmp_path)
    assert len(list(tmp_path.glob("*/_commits/*.json"))) == 5
    result = weekly_report.run_weekly_report_catch_up(spark, awkward_book, tmp_path)
    assert len(list(tmp_path.glob("*/_commits/*.json"))) == 13
    assert_same_rows(
        result, run_sql(awkward_book, load_sql("plans", "weekly_report_catch_up"))[1]
    )


def test_kpi_suite_replaces_previous_version_atomically(
    spark, small_book, tmp_path, stop_at_commit
):
    def publish(year):
        kpi_suite.run_kpi_suite_publish(spark, small_book, tmp_path, date(year, 1, 1))

    def get_first_month():
        return (
            Store(spark, tmp_path)
            .read("monthly_revenue")
            .agg(F.min("month"))
            .first()[0]
        )

    publish(2022)
    with stop_at_commit():
        publish(2023)
    assert get_first_month() == "2022-01"
    publish(2023)
    assert get_first_month() == "2023-01"


def test_stage_cleanup_is_idempotent(spark, awkward_book, tmp_path):
    quality.run_stage_cleanup(spark, awkward_book, tmp_path)
    cleaned = Store(spark, tmp_path).read(DEALS.name)
    assert_same_rows(
        cleaned.drop("stage"), read_star(spark, awkward_book).deals.drop("stage")
    )
    assert (
        quality.summarize_stage_variants(cleaned)
        .filter("status = 'respelled'")
        .isEmpty()
    )


def test_dashboard_panels_match_filtered_queries(spark, awkward_book, tmp_path):
    dashboard.run_dashboard_refresh(spark, awkward_book, tmp_path)
    store = Store(spark, tmp_path)
    star = read_star(spark, awkward_book)
    panels = defaultdict(list)
    for name in (
        "top_regions",
        "program_mix",
        "funnel",
        "latest_deals",
        "revenue_trend",
    ):
        for row in collect_tuples(store.read(name)):
            panels[name, *row[:3]].append(row[3:])

    selections = [
        ("FY", "all", "All"),
        ("H2", "program", "Plumbline Audit"),
        ("Q3", "industry", "Packaging"),
    ]
    for selection in selections:
        period, dimension, segment = selection
        filter_kwargs = {} if dimension == "all" else {dimension: segment}
        deals = filters.filter_segment(
            star.deals, star.programs, star.clients, **filter_kwargs
        )
        closing_deals = filters.filter_period(deals, 2024, period)
        created_deals = filters.filter_period(deals, 2024, period, on="created_at")
        expected = {
            "top_regions": breakdowns.regions_with_others(closing_deals, star.clients),
            "program_mix": breakdowns.program_mix(closing_deals, star.programs),
            "funnel": breakdowns.funnel_conversion(created_deals, 2024),
            "latest_deals": latest.deal_feed(star._replace(deals=closing_deals)),
        }
        for name, expected_df in expected.items():
            assert_same_rows(panels[name, *selection], expected_df)
        monthly = kpis.monthly_revenue(closing_deals, 2024).filter("total_revenue != 0")
        trend = [row for row in panels["revenue_trend", *selection] if row[1]]
        assert_same_rows(trend, monthly)
    assert "monthly_targets" in store and "client_movement" in store
