"""Read the tables of the deals dataset with their declared schemas.

A source directory contains ``<table>.parquet`` files or directories, a load job's output, or both.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dealmill.functions.periods import Period
from dealmill.schema import DEALS, STAR, Table
from dealmill.session import run_concurrently
from dealmill.sources.files import Folder
from dealmill.sources.store import Store, StoreSnapshot


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


class StarSchema(NamedTuple):
    """The deals fact table and its three dimension tables."""

    deals: DataFrame
    clients: DataFrame
    programs: DataFrame
    reps: DataFrame

    def by_table(self) -> dict[Table, DataFrame]:
        return dict(zip(STAR, self))

    def by_name(self) -> dict[str, DataFrame]:
        return {table.name: df for table, df in zip(STAR, self)}


def check_schema(actual_schema: StructType, table: Table) -> None:
    """Raise ``SchemaMismatch`` if any declared column is missing or has a different type."""
    actual_types = {
        column.name: column.dataType.simpleString() for column in actual_schema
    }
    mismatches = [
        f"{column.name} should be {column.dataType.simpleString()}"
        f" but is {actual_types.get(column.name, 'missing')}"
        for column in table.schema
        if actual_types.get(column.name) != column.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatch(f"{table.name}: {'; '.join(mismatches)}")


def parquet_path(source: str, table: Table) -> str:
    return f"{source}/{table.name}.parquet"


def has_table(spark: SparkSession, source: str, table: Table) -> bool:
    return Folder(spark, parquet_path(source, table)).exists() or table.name in Store(
        spark, source
    )


def read_tables(
    spark: SparkSession, source: str, *tables: Table, verify: bool = False
) -> list[DataFrame]:
    """Read tables with their declared schemas.

    Spark reads missing Parquet columns as nulls. Jobs that store or publish results should set
    ``verify``, which validates the file schema first and raises ``SchemaMismatch`` on failure.
    """
    store = Store(spark, source)

    def read(table: Table) -> DataFrame:
        if table.name in store:
            df = store.read(table.name)
        elif verify:
            df = spark.read.parquet(parquet_path(source, table))
        else:
            return spark.read.schema(table.schema).parquet(parquet_path(source, table))
        check_schema(df.schema, table)
        return df.select(*table.columns)

    if verify:
        return run_concurrently(spark, [partial(read, table) for table in tables])
    return [read(table) for table in tables]


def read_table(
    spark: SparkSession, source: str, table: Table, verify: bool = False
) -> DataFrame:
    return read_tables(spark, source, table, verify=verify)[0]


def read_deals_closing_in(spark: SparkSession, source: str, year: int) -> DataFrame:
    """Read deals closing in ``year``, using partition pruning if the source is a warehouse."""
    store = Store(spark, source)
    if DEALS.name in store:
        return store.read(DEALS.name, close_year=year).select(*DEALS.columns)
    return read_table(spark, source, DEALS).filter(Period.of(year).holds("close_date"))


def read_star(spark: SparkSession, source: str, verify: bool = False) -> StarSchema:
    return StarSchema(*read_tables(spark, source, *STAR, verify=verify))


def read_stored_star(snapshot: StoreSnapshot) -> StarSchema:
    return StarSchema(*[snapshot.read(table.name) for table in STAR])
