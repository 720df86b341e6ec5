"""Test the KPI, report and dashboard queries against hand-computed results for twelve deals."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, expr

from dealmill.analytics import (
    breakdowns,
    cards,
    filters,
    history,
    kpis,
    latest,
    quality,
    report,
    reps,
    retention,
)
from dealmill.plans.snapshot import build_monthly_snapshot
from dealmill.schema import CHANGES, CLIENTS, DEALS, PROGRAMS, REPS, TARGETS
from dealmill.sources.tables import StarSchema
from tests.helpers import make_table_df

AS_OF = date(2024, 6, 30)
SAMPLE_CSV_BY_TABLE = {
    DEALS: """
        deal_id,client_id,program_id,rep_id,deal_value,stage,close_date,created_at
        1,1,1,1,1600.00,Closed Won,2023-12-31,2023-12-06
        2,1,1,1,1000.00,Closed Won,2024-01-01,2023-12-20
        3,2,2,2,700.00,Closed Won,2024-01-31,2024-01-11
        4,3,2,2,0.00,Closed Won,2024-03-15,2024-02-01
        5,2,1,1,401.50,Closed Won,2024-11-30,2024-04-01
        6,2,2,1,,Closed Won,2024-11-30,2024-04-02
        7,,,,300.00,Closed Won,,2024-05-01
        8,1,3,1,900.00,Closed Lost,2024-02-29,2024-01-15
        9,2,3,3,500.00,Lead,,2024-06-01
        10,3,1,3,250.00,In Progress,2024-12-01,2024-06-02
        11,1,2,3,800.00,Negotiation,,2024-06-03
        12,99,1,2,100.00,,2024-06-10,2024-06-04
    """,
    CLIENTS: """
        client_id,client_name,region,state,created_at
        1,Alpha,East,NY,2023-12-05
        2,Beta,West,CA,2024-01-10
        3,Gamma,,,2024-01-20
        4,Omega,East,NJ,
    """,
    PROGRAMS: "program_id,program_name\n1,Core\n2,Plus\n3,Lite",
    REPS: "rep_id,full_name\n1,Rep A\n2,Rep A\n3,Rep C\n4,Rep D",
}
PARSERS = {"long": int, "decimal": Decimal, "date": date.fromisoformat, "string": str}


@pytest.fixture(scope="module")
def star(spark):
    def parse_csv(table, csv_text):
        header, *lines = [
            line.strip().split(",") for line in csv_text.strip().splitlines()
        ]
        converters = {
            name: PARSERS[table.schema[name].dataType.typeName()] for name in header
        }
        rows = [
            {name: converters[name](x) for name, x in zip(header, line) if x}
            for line in lines
        ]
        return make_table_df(spark, table, rows)

    return StarSchema(
        *[parse_csv(table, csv_text) for table, csv_text in SAMPLE_CSV_BY_TABLE.items()]
    )


def format_rows(df):
    return [
        " ".join("-" if value is None else str(value) for value in row)
        for row in df.collect()
    ]


def test_monthly_revenue_covers_full_calendar_year(star):
    assert format_rows(kpis.monthly_revenue(star.deals, 2024)) == [
        "2024-01 1700.00 2",
        "2024-03 0.00 1",
        "2024-11 401.50 2",
    ]


def test_program_share(star):
    assert format_rows(kpis.program_share(star.deals, star.programs)) == [
        "Core 3001.50 3 81.1",
        "Plus 700.00 3 18.9",
    ]


def test_top_regions_mean_ignores_nulls(star):
    assert format_rows(kpis.top_regions(star.deals, star.clients)) == [
        "East NY 2600.00 2 1300.000000",
        "West CA 1101.50 3 550.750000",
        "- - 0.00 1 0.000000",
    ]


def test_stage_funnel_sorts_unknown_stages_first(star):
    assert format_rows(kpis.stage_funnel(star.deals, 2024)) == [
        "- 1 100.00 100.000000 0",
        "In Progress 1 250.00 250.000000 0",
        "Lead 1 500.00 500.000000 1",
        "Negotiation 1 800.00 800.000000 4",
        "Closed Won 5 1401.50 350.375000 5",
        "Closed Lost 1 900.00 900.000000 6",
    ]


def test_rep_win_rate_separates_reps_with_same_name(star):
    assert format_rows(kpis.rep_win_rate(star.deals, star.reps)) == [
        "2 Rep A 2 0 3 100.0 700.00",
        "1 Rep A 4 1 5 80.0 3001.50",
        "3 Rep C 0 0 3 - 0.00",
    ]


def test_mom_growth_skips_missing_months_and_rounds_half_up(star):
    assert format_rows(kpis.mom_growth(star.deals)) == [
        "- 300.00 - -",
        "2023-12 1600.00 300.00 433.3",
        "2024-01 1700.00 1600.00 6.3",
        "2024-03 0.00 1700.00 -100.0",
        "2024-11 401.50 0.00 -",
    ]


def test_quarterly_summary(star):
    assert sorted(format_rows(kpis.kpi_summary(star.deals))) == [
        "- - 1 300.00 300.000000 0",
        "2023 4 1 1600.00 1600.000000 1",
        "2024 1 3 1700.00 566.666667 3",
        "2024 4 2 401.50 401.500000 1",
    ]


def test_new_clients(star):
    assert format_rows(kpis.new_clients(star.clients)) == [
        "- 1",
        "2023-12 1",
        "2024-01 2",
    ]


def test_report_tables(star):
    assert (
        format_rows(report.report_monthly(star.deals, 2024))[-1] == "Nov 2024 401.50 2"
    )
    assert (
        format_rows(report.report_programs(star.deals, star.programs))[0]
        == "Core 3001.50 3 1001"
    )
    assert format_rows(report.report_regions(star.deals, star.clients, 1)) == [
        "East NY 2600.00 2"
    ]
    assert (
        format_rows(report.report_reps(star.deals, star.reps))[0]
        == "1 Rep A 4 3001.50 80.0"
    )


def test_executive_summary_mean_divides_by_all_won_deals(star):
    assert format_rows(report.executive_summary(star.deals, AS_OF)) == [
        "2101.50 5 420.30 $2,102 5 $420 June 30, 2024"
    ]


def test_recent_deals_include_open_deals(star):
    rows = latest.recent_deals(star.deals, star.clients, star.programs).collect()
    assert [row.deal_id for row in rows] == [10, 6, 5, 4, 8, 3, 2, 1, 11, 9]


def test_recent_deals_fall_back_when_top_candidates_are_orphans(strained):
    rows = [
        {"deal_id": n, "client_id": 1 if n < 3 else 99, "program_id": 1}
        for n in range(300)
    ]
    result_df = latest.recent_deals(
        make_table_df(strained, DEALS, rows),
        make_table_df(strained, CLIENTS, [{"client_id": 1}]),
        make_table_df(strained, PROGRAMS, [{"program_id": 1}]),
        n=2,
    )
    assert [row.deal_id for row in result_df.collect()] == [2, 1]


def test_filters_compose_and_default_segment_keeps_orphans(star):
    deals_df, clients_df, programs_df, _ = star
    assert filters.filter_segment(deals_df, programs_df, clients_df).count() == 12
    filtered_df = deals_df.transform(filters.filter_period, 2024, "Q1").transform(
        filters.filter_segment, programs_df, clients_df, program="Plus"
    )
    assert sorted(row.deal_id for row in filtered_df.collect()) == [3, 4]


def test_kpi_cards_aggregate_by_quarter_half_and_year(star):
    assert sorted(format_rows(cards.kpi_cards(star.deals, star.clients, 2024))) == [
        "FY 2101.50 3 3 525.38 83.3",
        "H1 1700.00 3 3 566.67 75.0",
        "H2 401.50 3 1 401.50 100.0",
        "Q1 1700.00 3 3 566.67 75.0",
        "Q2 0.00 3 0 - -",
        "Q3 0.00 3 0 - -",
        "Q4 401.50 3 1 401.50 100.0",
    ]


def test_period_deltas_use_percent_change_except_points_for_win_rate(star):
    deltas_df = cards.period_deltas(star.deals, star.clients, 2024)
    assert sorted(
        format_rows(deltas_df.filter("period = 'FY' OR metric = 'revenue'"))
    ) == [
        "FY avg_deal 525.38 1600.00 -67.2",
        "FY buying_clients 3.00 1.00 200.0",
        "FY revenue 2101.50 1600.00 31.3",
        "FY total_clients 3.00 1.00 200.0",
        "FY win_rate_pct 83.30 100.00 -16.7",
        "H2 revenue 401.50 1700.00 -76.4",
        "Q3 revenue 0.00 0.00 -",
        "Q4 revenue 401.50 0.00 -",
    ]


def test_yoy_summary(star):
    assert sorted(format_rows(cards.yoy_summary(star.deals, 2024))) == [
        "avg_deal 420.30 1600.00 -73.7",
        "deals_closed 5.00 1.00 400.0",
        "revenue 2101.50 1600.00 31.3",
        "win_rate_pct 83.30 100.00 -16.7",
    ]


def test_kpi_trends_include_every_month(star):
    assert format_rows(
        cards.kpi_trends(star.deals, star.clients, date(2024, 4, 30), 6)
    ) == [
        "2023-11 0.00 0 - -",
        "2023-12 1600.00 1 1600.00 100.0",
        "2024-01 1700.00 3 850.00 100.0",
        "2024-02 0.00 3 - 0.0",
        "2024-03 0.00 3 0.00 100.0",
        "2024-04 0.00 3 - -",
    ]


def test_revenue_vs_target_handles_unmet_zero_and_missing_targets(spark, star):
    target_rows = [(date(2024, 1, 1), Decimal(2000)), (date(2024, 2, 1), Decimal(0))]
    targets_df = make_table_df(
        spark, TARGETS, [dict(zip(TARGETS.columns, row)) for row in target_rows]
    )
    assert format_rows(cards.revenue_vs_target(star.deals, targets_df, 2024)) == [
        "2024-01 1700.00 2000.00 -300.00 85.0",
        "2024-02 0.00 0.00 0.00 -",
        "2024-03 0.00 - - -",
        "2024-11 401.50 - - -",
    ]


def test_regions_outside_top_n_are_grouped_as_others(star):
    assert format_rows(
        breakdowns.regions_with_others(star.deals, star.clients, n=1)
    ) == [
        "1 East 2600.00 100.0",
        "2 Others 1101.50 42.4",
    ]


def test_program_mix(star):
    mix_df = breakdowns.program_mix(star.deals, star.programs)
    assert sorted(format_rows(mix_df)) == ["Core 81 Core 81%", "Plus 19 Plus 19%"]


def test_lost_and_unknown_stage_deals_count_as_leads_only(star):
    assert format_rows(breakdowns.funnel_conversion(star.deals, 2024)) == [
        "1 Lead 10 100.0 -",
        "2 Qualified 6 60.0 60.0",
        "3 Proposal 6 60.0 100.0",
        "4 Negotiation 6 60.0 100.0",
        "5 Closed Won 5 50.0 83.3",
    ]


def test_inactive_client_churns_in_month_of_last_won_deal(star):
    clients_df = star.clients.withColumn("is_active", col("client_id") == 2)
    movement_df = retention.client_movement(clients_df, star.deals)
    assert format_rows(movement_df) == [
        "2023-12 1 0 1",
        "2024-01 2 1 1",
        "2024-03 0 1 -1",
    ]
    assert sorted(format_rows(build_monthly_snapshot(star.deals, clients_df))) == [
        "202312 2023-12-01 1600.00 1 0 1 0 1600.00",
        "202401 2024-01-01 1700.00 2 1 2 0 850.00",
        "202402 2024-02-01 0.00 0 0 0 1 -",
        "202403 2024-03-01 0.00 0 1 1 0 0.00",
        "202411 2024-11-01 401.50 0 0 2 0 401.50",
    ]


def test_deal_feed_includes_rep_name_and_status(star):
    assert format_rows(latest.deal_feed(star, n=2)) == [
        "1 10 Gamma Core - 250.00 2024-12-01 In Progress Rep C",
        "2 6 Beta Plus West - 2024-11-30 Won Rep A",
    ]


def test_reps_are_ranked_overall_and_within_region(star):
    reps_df = star.reps.withColumn("region", expr("if(rep_id = 1, 'North', 'South')"))
    assert sorted(format_rows(reps.rep_ranking(star.deals, reps_df))) == [
        "1 Rep A North 3001.50 1 1",
        "2 Rep A South 700.00 2 1",
        "3 Rep C South 0.00 3 2",
    ]


def test_cohort_offsets_use_calendar_months(star):
    assert sorted(format_rows(retention.cohort_trends(star.clients, star.deals))) == [
        "2023-12 0 1 1 100.0 1600.00",
        "2023-12 1 1 1 100.0 1000.00",
        "2024-01 0 2 1 50.0 700.00",
        "2024-01 10 2 1 50.0 401.50",
        "2024-01 2 2 1 50.0 0.00",
    ]


def test_drill_down_depth_distinguishes_subtotal_from_null_region(star):
    rollup_df = breakdowns.drill_down(star.deals, star.clients).filter("depth != 2")
    assert sorted(format_rows(rollup_df)) == [
        "0 - - - - 3701.50 6",
        "1 - - - - 0.00 1",
        "1 East - - - 2600.00 2",
        "1 West - - - 1101.50 3",
        "3 - - 3 Gamma 0.00 1",
        "3 East NY 1 Alpha 2600.00 2",
        "3 West CA 2 Beta 1101.50 3",
    ]


@pytest.fixture(scope="module")
def edits(spark):
    """Return change events for deal 9, with the first two duplicated.

    The planned close date slips ten days as the deal advances a stage, then moves three days
    earlier before the deal is won.
    """
    changes = [
        (1, "Lead", 10),
        (2, "Proposal", 20),
        (3, "Proposal", 17),
        (4, "Closed Won", 1),
    ]
    rows = [
        {
            "change_id": day,
            "deal_id": 9,
            "rep_id": 3,
            "op": "update",
            "changed_at": datetime(2025, 1, day),
            "stage": stage,
            "close_date": date(2025, 2, close_day),
        }
        for day, stage, close_day in changes
    ]
    return make_table_df(spark, CHANGES, rows + rows[:2])


def test_funnel_history_tracks_stage_transitions(star, edits):
    history_df = history.deal_history(star.deals.filter("deal_id = 9"), edits)
    assert sorted(
        format_rows(history.funnel_history(history_df).filter("day >= '2025-01-01'"))
    ) == [
        "2025-01-02 Lead 0 1 0",
        "2025-01-02 Proposal 1 0 1",
        "2025-01-04 Closed Won 1 0 1",
        "2025-01-04 Proposal 0 1 0",
    ]


def test_close_date_slippage_counts_only_changes_while_open(edits):
    assert format_rows(history.close_date_slippage(edits)) == ["3 1 1 1 7"]


def test_null_foreign_keys_are_not_orphans(star):
    assert format_rows(quality.validate_tables(star)) == ["deals 12 client_id orphan"]


def test_missing_and_duplicate_keys_are_reported(spark, star):
    invalid_programs_df = make_table_df(
        spark, PROGRAMS, [{"program_id": 1, "program_name": "x"}] * 2 + [{}]
    )
    invalid_star = star._replace(programs=star.programs.union(invalid_programs_df))
    assert sorted(format_rows(quality.validate_tables(invalid_star))) == [
        "deals 12 client_id orphan",
        "programs - program_id missing",
        "programs - program_name missing",
        "programs 1 program_id duplicate_key",
    ]
