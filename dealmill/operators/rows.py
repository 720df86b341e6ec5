"""Helpers for creating, unioning, deduplicating, ranking and aggregating rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, max_by, struct
from pyspark.sql.types import StructType

from dealmill.functions.columns import ColumnOrName


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def literal_rows(
    spark: SparkSession, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame from literals in the JVM to avoid starting a Python worker."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in row.items()]) for row in rows
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*null_cols).limit(0)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` per key. Hot keys are reduced map-side."""
    payload = struct(*[name for name in rows.columns if name not in keys])
    latest = rows.groupBy(*keys).agg(max_by(payload, struct(*order)).alias("_last"))
    return latest.select(*keys, "_last.*").select(*rows.columns)


def top_n(
    rows: DataFrame, n: int, order: Sequence[ColumnOrName], within: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``n`` rows, overall or per group, with their 1-based ``position``.

    Spark applies the limit in each task before the shuffle, so no task receives a whole group.
    """
    if not within:
        rows = rows.orderBy(*order).limit(n)
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
    return rows.select(row_number.alias("position"), "*").filter(col("position") <= n)


def sum_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum all non-key columns per key, preserving their types and treating null as 0."""
    return rows.groupBy(*keys).agg(
        *[
            coalesce(F.sum(field.name), lit(0)).cast(field.dataType).alias(field.name)
            for field in rows.schema
            if field.name not in keys
        ]
    )
