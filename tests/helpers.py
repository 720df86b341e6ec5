"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dealmill import schema

SOURCE_TABLES = (
    *schema.STAR,
    schema.TARGETS,
    schema.CHANGES,
    schema.FLAT_DEALS,
    schema.EXTRACT_LINES,
    schema.SIGNUPS,
)


def make_table_df(spark, table, rows):
    """Create a DataFrame with the table's schema from dicts. Missing columns are null."""
    return spark.createDataFrame(_to_arrow_table(table, rows), table.schema)


def make_df(spark, schema_ddl, rows):
    """Create a DataFrame from a DDL schema string and tuples."""
    struct_type = StructType.fromDDL(schema_ddl)
    records = [dict(zip(struct_type.fieldNames(), row)) for row in rows]
    return make_table_df(spark, schema.Table("", struct_type), records)


def write_source_tables(folder, tables):
    """Write all source tables to ``folder`` as Parquet. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table in SOURCE_TABLES:
        write_rows(Path(folder) / f"{table.name}.parquet", table, tables.get(table, []))
    return str(folder)


def write_rows(path, table, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), path)


def _to_arrow_table(table, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def read_rows(folder, table):
    return pq.read_table(Path(folder) / f"{table.name}.parquet").to_pylist()


def run_sql(folder, statement):
    """Run a DuckDB query on the source tables and return its column types and rows."""
    with duckdb.connect() as connection:
        for table in SOURCE_TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{folder}/{table.name}.parquet'"
            )
        result = connection.sql(statement)
        return dict(zip(result.columns, map(str, result.types))), result.fetchall()


def collect_tuples(rows):
    return [tuple(row) for row in (rows if isinstance(rows, list) else rows.collect())]


def assert_same_rows(actual, expected, ordered=False):
    """Assert that rows match, comparing floats with a tolerance and other values exactly."""
    actual = collect_tuples(actual)
    expected = collect_tuples(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-9)
                if isinstance(value, float)
                else value
            )
            for value in expected_row
        )
    assert len(actual) == len(expected)


def _sort_key(row):
    """Return a sort key that uses floats only as tiebreakers, as they may have rounding errors."""
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [(value is not None, value) for value in floats_last]


def rows_scanned_per_stage(spark):
    """Return the number of rows read from files by each recent Spark stage, keyed by stage id."""
    spark_context = spark.sparkContext._jsc.sc()
    spark_context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = spark_context.statusStore().stageList(None, False, False, no_quantiles, [])
    return {
        stage.stageId(): stage.inputRecords()
        for stage in (stages.apply(index) for index in range(min(stages.size(), 300)))
    }


def rows_scanned_by(spark, action):
    """Run ``action`` and return the number of rows it reads from files."""
    last_stage_id = max(rows_scanned_per_stage(spark), default=-1)
    action()
    return sum(
        row_count
        for stage_id, row_count in rows_scanned_per_stage(spark).items()
        if stage_id > last_stage_id
    )


def physical_plan(df):
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
