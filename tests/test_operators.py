from collections import Counter
from decimal import Decimal
from itertools import groupby
from math import ceil
from random import Random

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from dealmill.operators.components import connected_components
from dealmill.operators.inserts import append_rows, prepare_inserts, with_surrogate_keys
from dealmill.operators.joins import lookup_join, prune_dimension
from dealmill.operators.ordered import (
    OrderedGroups,
    position,
    previous_row,
    running_sum,
)
from dealmill.operators.quantiles import banded_quantiles
from dealmill.operators.rules import split_valid_invalid
from dealmill.schema import CLIENTS, PROGRAMS
from tests.helpers import assert_same_rows, make_df, physical_plan, make_table_df


@pytest.mark.parametrize("nulls_equal", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(strained, how, nulls_equal):
    rng = Random(0)
    facts = [(n, rng.choice([1, 1, 2, None, 9, n])) for n in range(200)]
    facts = make_df(strained, "deal_id bigint, k bigint", facts)
    dimension = make_df(
        strained, "k int, v string", [(1, "a"), (2, "b"), (None, "c"), (50, "d")]
    )
    join_condition = (
        facts.k.eqNullSafe(dimension.k) if nulls_equal else facts.k == dimension.k
    )
    expected = facts.join(dimension, join_condition, how).drop(dimension.k)
    result = lookup_join(facts, dimension, "k", how, nulls_equal=nulls_equal)
    assert_same_rows(result.select(*expected.columns), expected)


def test_lookup_join_spreads_skewed_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    key = when(col("id") < 100_000, 7).otherwise(col("id"))
    facts = session.range(200_000).select(col("id").alias("deal_id"), key.alias("k"))
    joined = lookup_join(facts, session.range(200_000).toDF("k"), "k")
    sizes = [
        row["count"] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 200_000
    assert max(sizes) < 50_000


def test_prune_dimension_uses_broadcast_semi_join_for_small_fact_table(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10000")
    facts = make_df(
        session, "deal_id bigint, k bigint", [(1, 5), (2, 5), (3, -1), (4, None)]
    )
    dimension = session.range(100_000).select(
        col("id").alias("k"), (-col("id")).alias("v")
    )
    result = prune_dimension(dimension, facts, "k")
    assert "BroadcastHashJoin LeftSemi" in physical_plan(result)
    assert_same_rows(result, [(5, -5)])
    assert prune_dimension(dimension, dimension, "k") is dimension


@pytest.mark.parametrize("build", [OrderedGroups.many, OrderedGroups.few])
def test_running_aggregates_match_python_reference(either, build):
    rng = Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", "", str(n // 4)]),
            n,
            rng.choice([None, None, -2, 5]),
        )
        for n in range(300)
    ]
    expected = []
    for key, group in groupby(sorted(rows), key=lambda row: row[0]):
        total = previous = None
        for row_num, (_, n, value) in enumerate(group, start=1):
            total = total if value is None else (total or 0) + value
            expected.append(
                (key or None, n, row_num, total, previous, row_num * (row_num + 1) // 2)
            )
            previous = value

    source = make_df(
        either, "k string, n int, v bigint", [(k or None, n, v) for k, n, v in rows]
    )
    groups = build(source, ["k"], ["n"]).with_running(
        place=position(), so_far=running_sum("v"), before=previous_row("n", "v")
    )
    result = groups.with_running(places=running_sum("place")).rows
    assert_same_rows(
        result.select("k", "n", "place", "so_far", "before.v", "places"), expected
    )


def test_connected_components_on_chain_star_and_pair_graphs(spark):
    chain = [(n, n + 1) for n in range(400)]
    star = [(1_000, n) for n in range(1_001, 1_100)]
    pairs = [(-1, -2), (-2, -1), (2**40, -7), (5_000, 5_000)]
    edges = make_df(spark, "a bigint, b bigint", chain + star + pairs)
    labels = dict(connected_components(edges).collect())
    assert sorted(Counter(labels.values()).values()) == [2, 2, 100, 401]
    assert all(labels[a] == labels[b] for a, b in chain + star + pairs if a != b)


def test_banded_quantiles_match_nearest_rank_quantiles(either):
    rng = Random(2)
    groups = {
        size: sorted(
            Decimal(rng.choice([0, rng.randrange(-9_000, 9_000)])) / 100
            for _ in range(size)
        )
        for size in (1, 2, 3, 4, 10, 333)
    }
    rows = [
        (n, size, value)
        for size, values in groups.items()
        for n, value in enumerate(values)
    ]
    source = make_df(either, "deal_id bigint, k int, v decimal(12,2)", rows)
    expected = [
        (size, *[values[ceil(p * size / 100) - 1] for p in (25, 90, 100)])
        for size, values in groups.items()
    ]
    assert_same_rows(
        banded_quantiles(source, "k", "v", {"a": 25, "b": 90, "c": 100}, 10), expected
    )


def test_surrogate_keys_are_unique_deterministic_and_above_existing_keys(spark):
    existing = [make_df(spark, "key bigint", [(2**40,), (None,)])]
    df = spark.range(60_000)
    keys = dict(with_surrogate_keys(df, "key", ["id"], existing).collect())
    assert len(set(keys.values())) == 60_000
    assert min(keys.values()) > 2**40
    assert keys == dict(
        with_surrogate_keys(df.repartition(5), "key", ["id"], existing).collect()
    )


def test_defaults_fill_missing_columns_but_not_explicit_nulls(spark):
    df = make_df(spark, "client_name string, country string", [("a", None)])
    inserts = prepare_inserts(
        df, CLIENTS, ["client_name"], [make_table_df(spark, CLIENTS, [])]
    )
    assert inserts.dtypes == make_table_df(spark, CLIENTS, []).dtypes
    row = inserts.first()
    assert (row.client_id > 0, row.country, row.is_active, row.region) == (
        True,
        None,
        True,
        None,
    )


def test_append_rows_keeps_existing_rows_and_duplicate_names(spark):
    existing = make_table_df(
        spark, PROGRAMS, [{"program_id": 7, "program_name": "Core"}]
    )
    new_rows = make_df(spark, "program_name string", [("Core",), ("Core",), ("Plus",)])
    names = dict(
        append_rows(existing, new_rows, PROGRAMS)
        .select(*PROGRAMS.columns[:2])
        .collect()
    )
    assert min(names) == 7
    assert sorted(names.values()) == ["Core", "Core", "Core", "Plus"]


def test_validation_reports_every_rule_violation(spark):
    rows = [
        {"program_id": 1, "program_name": "é" * 100},
        {"program_id": 2, "category": "c" * 51},
    ]
    valid_df, invalid_df = split_valid_invalid(
        make_table_df(spark, PROGRAMS, rows), PROGRAMS
    )
    assert [row.program_id for row in valid_df.collect()] == [1]
    assert invalid_df.first().broken_rules == [
        ("program_name", "missing"),
        ("category", "too_long"),
    ]
