"""Incremental maintenance of sums and exact distinct counts from signed entries."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from dealmill.functions.columns import any_of
from dealmill.operators.joins import prefilter_by_batch_keys
from dealmill.operators.rows import sum_by_key, union_by_name
from dealmill.sources.scratch import materialize
from dealmill.sources.store import Draft

BALANCE = "_balance"


def update_totals(
    draft: Draft, table_name: str, entries: DataFrame, keys: Sequence[str]
) -> None:
    """Add signed entries to a small aggregate table, dropping rows whose totals are all zero."""
    draft.replace(
        table_name,
        _net_entries(
            union_by_name([draft.read_or_empty(table_name, entries), entries]), keys
        ),
    )


def post(
    draft: Draft, table_name: str, entries: DataFrame, keys: Sequence[str], count: str
) -> DataFrame:
    """Sum signed entries by key, append them to a large ledger, and return them with ``members``.

    ``members`` is +1 when a key's ``count`` becomes positive and -1 when it stops being positive.
    Its sum over a group is the change in that group's distinct key count. Keys containing a null
    are never counted. The ledger is clustered by ``keys``, and lookups filter on the first key.

    A caller that has already read the ledger rows for these keys can skip the lookup by passing
    their existing ``count`` in the ``BALANCE`` column of ``entries``.
    """
    net_by_key = partial(_net_entries, keys=keys)
    keys = list(keys)
    if BALANCE in entries.columns:
        net_entries = materialize(net_by_key(entries), "netted-entries")
        draft.append(
            table_name, net_entries.drop(BALANCE), fold=net_by_key, cluster_by=keys
        )
    else:
        ledger = draft.read_or_empty(table_name, entries)
        net_entries = draft.append(
            table_name, net_by_key(entries), fold=net_by_key, cluster_by=keys
        )
        existing = prefilter_by_batch_keys(ledger, net_entries, keys[0]).join(
            net_entries, keys, "left_semi"
        )
        net_entries = net_entries.join(
            existing.groupBy(*keys).agg(F.sum(count).alias(BALANCE)), keys, "left"
        )

    prior_count = coalesce(BALANCE, lit(0))
    membership_delta = (prior_count + col(count) > 0).cast("bigint") - (
        prior_count > 0
    ).cast("bigint")
    distinct_count_delta = when(any_of(map(isnull, keys)), 0).otherwise(
        membership_delta
    )
    return net_entries.withColumn("members", distinct_count_delta).drop(BALANCE)


def _net_entries(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    nonzero_conditions = [
        col(name) != 0 for name in entries.columns if name not in (*keys, BALANCE)
    ]
    return sum_by_key(entries, keys).filter(any_of(nonzero_conditions))
