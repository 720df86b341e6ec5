"""Prepare rows for insertion by applying column defaults and generating surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    greatest,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from dealmill.operators.rows import union_by_name
from dealmill.schema import Table

KEY_BUCKETS = 16_384


def with_defaults(
    df: DataFrame, table: Table, omitted_col: str | None = None
) -> DataFrame:
    """Fill omitted columns with their defaults, preserving explicit nulls.

    A column is omitted if ``df`` lacks it or, per row, if the array in ``omitted_col`` lists it.
    """
    fill_exprs = {}
    for field in table.schema.fields[1:]:
        default = lit(table.defaults.get(field.name)).cast(field.dataType)
        if field.name not in df.columns:
            fill_exprs[field.name] = default
        elif omitted_col and field.name in table.defaults:
            is_omitted = array_contains(omitted_col, field.name)
            fill_exprs[field.name] = coalesce(field.name, when(is_omitted, default))
    return df.withColumns(fill_exprs)


def with_surrogate_keys(
    df: DataFrame, key: str, natural_key: Sequence[str], taken: Sequence[DataFrame]
) -> DataFrame:
    """Assign unique keys, above any ``key`` in ``taken``, to rows identified by ``natural_key``.

    Rows are hashed into buckets and numbered within each. Bucket ``i`` uses the offsets equal to
    ``i`` modulo ``KEY_BUCKETS``. Unlike hash keys these cannot collide, and unlike a single
    sequence they need no global sort. Keys are deterministic but not contiguous.
    """
    existing_keys = union_by_name(frame.select(key) for frame in taken)
    max_key = existing_keys.agg(greatest(F.max(key), lit(0))).scalar()
    bucket = pmod(xxhash64(*natural_key), lit(KEY_BUCKETS))
    row_index = (
        row_number()
        .over(Window.partitionBy(bucket).orderBy(*natural_key))
        .cast("bigint")
        - 1
    )
    numbered = df.withColumn(key, row_index * KEY_BUCKETS + bucket + 1)
    return numbered.withColumn(key, col(key) + max_key)


def prepare_inserts(
    df: DataFrame,
    table: Table,
    natural_key: Sequence[str],
    taken: Sequence[DataFrame],
    omitted_col: str | None = None,
) -> DataFrame:
    """Apply defaults, assign surrogate keys and order the columns to match ``table``.

    Any ``natural_key`` columns that are not in the table's schema come last.
    """
    keyed = with_surrogate_keys(
        with_defaults(df, table, omitted_col), table.key, natural_key, taken
    )
    return keyed.select(
        *table.columns, *[name for name in natural_key if name not in table.columns]
    )


def append_rows(
    existing: DataFrame,
    new_rows: DataFrame,
    table: Table,
    referrers: Sequence[DataFrame] = (),
) -> DataFrame:
    """Append ``new_rows`` with generated keys, like a SQL ``INSERT`` with a column list.

    New keys also avoid the foreign keys in ``referrers``, so orphans cannot match a new row.
    """
    return union_by_name(
        [
            existing,
            prepare_inserts(new_rows, table, new_rows.columns, [existing, *referrers]),
        ]
    )
