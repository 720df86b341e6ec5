"""Tests for physical plan properties that affect performance at scale."""

import re
from unittest import mock

import pytest

from dealmill.catalog import discover_jobs
from dealmill.sources.store import Draft
from tests.helpers import physical_plan


def get_query_plan(spark, source, job_name):
    return physical_plan(discover_jobs()[job_name](spark, source))


@pytest.mark.parametrize(
    "name",
    [
        "monthly_revenue",
        "executive_summary",
        "kpi_cards",
        "revenue_vs_target",
        "filter_period",
    ],
)
def test_date_filters_are_pushed_down(spark, small_book, name):
    assert re.search(
        r"PushedFilters: .*LessThan\(close_date,2025-01-01\)",
        get_query_plan(spark, small_book, name),
    )


@pytest.mark.parametrize(
    "name", ["top_regions", "recent_deals", "deal_feed", "regions_with_others"]
)
def test_top_n_queries_avoid_full_sort(spark, small_book, name):
    assert "TakeOrderedAndProject" in get_query_plan(spark, small_book, name)


@pytest.mark.parametrize(
    "name",
    [
        "top_regions",
        "drill_down",
        "client_profile",
        "cohort_trends",
        "rolling_buyers",
        "period_deltas",
    ],
)
def test_no_forced_broadcast_cross_join_python_udf_or_unused_column(
    strained, small_book, name
):
    assert not re.search(
        "Broadcast|Cartesian|Python|notes", get_query_plan(strained, small_book, name)
    )


def test_non_skewed_groups_use_one_shuffle(spark, small_book):
    assert (
        len(
            re.findall(
                r"\) Exchange", get_query_plan(spark, small_book, "repeat_purchases")
            )
        )
        == 1
    )


def get_published_plans(spark, source, job_name):
    with mock.patch.object(
        Draft, "replace", autospec=True, side_effect=Draft.replace
    ) as replace:
        discover_jobs()[job_name](spark, source)
    return "".join(physical_plan(call.args[2]) for call in replace.call_args_list)


def test_kpi_suite_aggregation_is_not_coalesced_into_one_task(spark, small_book):
    assert "Coalesce" not in get_published_plans(spark, small_book, "kpi_suite_publish")


def test_weekly_report_aggregation_is_not_coalesced_into_one_task(spark, small_book):
    assert "Coalesce" not in get_published_plans(spark, small_book, "weekly_report")


def test_large_change_feed_join_uses_fixed_partition_count(strained, small_book):
    assert (
        get_query_plan(strained, small_book, "funnel_history").count(
            "REPARTITION_BY_NUM"
        )
        >= 2
    )
