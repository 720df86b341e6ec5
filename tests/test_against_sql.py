"""Check that each query with reference SQL returns exactly the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import dealmill
from dealmill.catalog import PACKAGES, discover_jobs
from dealmill.sql_files import load_sql
from tests.helpers import assert_same_rows, run_sql

PACKAGE_BY_QUERY = {
    path.stem: package
    for package in PACKAGES
    for path in sorted(Path(dealmill.__file__).parent.glob(f"{package}/sql/*.sql"))
}
SETUPS = {
    "typical": ("spark", "small_book"),
    "awkward": ("strained", "awkward_book"),
    "empty": ("spark", "empty_book"),
}
ORDERED_QUERIES = {
    *[
        "monthly_revenue",
        "program_share",
        "top_regions",
        "stage_funnel",
        "rep_win_rate",
    ],
    *[
        "mom_growth",
        "new_clients",
        "recent_deals",
        "deal_feed",
        "kpi_trends",
        "revenue_vs_target",
    ],
    *["report_monthly", "report_programs", "report_regions", "report_reps"],
    *["regions_with_others", "funnel_conversion", "client_movement"],
}

# Map DuckDB type names to Spark type names. DuckDB widens all sums to 128 bits.
TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "hugeint": "bigint",
    "decimal(38,2)": "decimal(22,2)",
}


def to_spark_type(duckdb_type):
    name = duckdb_type.lower().replace("timestamp", "timestamp_ntz")
    return (
        f"array<{to_spark_type(name[:-2])}>"
        if name.endswith("[]")
        else TYPE_NAMES.get(name, name)
    )


@pytest.fixture(scope="module", params=SETUPS)
def results(request):
    """Submit the selected queries to a thread pool up front, as they mostly wait on tiny data."""
    session, data_dir = map(request.getfixturevalue, SETUPS[request.param])
    queries = discover_jobs()

    def run_query(name):
        df = queries[name](session, data_dir)
        return df.dtypes, df.collect()

    selected = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["results"] == request.param
    )
    pool = ThreadPoolExecutor(5)
    yield data_dir, {name: pool.submit(run_query, name) for name in selected}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", PACKAGE_BY_QUERY)
def test_query_matches_reference_sql(results, name):
    data_dir, futures = results
    dtypes, rows = futures[name].result()
    expected_dtypes, expected = run_sql(
        data_dir, load_sql(PACKAGE_BY_QUERY[name], name)
    )
    assert_same_rows(rows, expected, ordered=name in ORDERED_QUERIES)
    assert dtypes == [
        (column, to_spark_type(dtype)) for column, dtype in expected_dtypes.items()
    ]
