"""Validate rows against the constraints declared by their table."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)

from dealmill.functions.columns import any_of
from dealmill.operators.joins import left_join_dimensions
from dealmill.schema import DIMENSIONS, Table
from dealmill.sources.tables import StarSchema


class Check(NamedTuple):
    """A named validation rule on one column. ``broken`` is true for violations and never null."""

    column_name: str
    rule: str
    broken: Column


def build_row_checks(table: Table) -> list[Check]:
    """Build the row-level checks for required values and maximum lengths."""
    null_checks = [
        Check(name, "missing", col(name).isNull()) for name in table.required
    ]
    length_checks = [
        Check(name, "too_long", col(name).isNotNull() & (length(name) > limit))
        for name, limit in table.max_lengths.items()
    ]
    return null_checks + length_checks


def build_foreign_key_checks(
    star: StarSchema,
    dimensions: Sequence[Table] = DIMENSIONS,
    profile: DataFrame | None = None,
) -> tuple[DataFrame, list[Check]]:
    """Return deals with a match flag per foreign key, and the checks that use those flags.

    Null foreign keys are allowed. For ``profile``, see ``lookup_join``.
    """
    dimension_keys, checks = {}, []
    for table in dimensions:
        key, flag = table.key, f"_known_{table.key}"
        dimension_keys[key] = (
            star.by_table()[table].select(key, lit(True).alias(flag)).distinct()
        )
        checks.append(Check(key, "orphan", col(key).isNotNull() & isnull(flag)))
    return left_join_dimensions(star.deals, dimension_keys, profile), checks


def any_check_failed(checks: Sequence[Check]) -> Column:
    return any_of(check.broken for check in checks)


def violations(
    df: DataFrame, checks: Sequence[Check], *id_cols: Column | str
) -> DataFrame:
    """Return one row per violation, with ``id_cols``, ``column_name`` and ``rule``."""
    return df.filter(any_check_failed(checks)).select(
        *id_cols, inline(_failed_rule_names(checks))
    )


def split_valid_invalid(df: DataFrame, table: Table) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid and invalid rows, adding ``broken_rules`` to the invalid ones."""
    checks = build_row_checks(table)
    invalid_df = df.filter(any_check_failed(checks)).withColumn(
        "broken_rules", _failed_rule_names(checks)
    )
    return df.filter(~any_check_failed(checks)), invalid_df


def _failed_rule_names(checks: Sequence[Check]) -> Column:
    failures = [
        when(
            is_violated, struct(lit(name).alias("column_name"), lit(rule).alias("rule"))
        )
        for name, rule, is_violated in checks
    ]
    return array_compact(array(*failures))
