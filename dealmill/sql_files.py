"""Load the reference SQL stored alongside the queries.

Each file implements a query in DuckDB SQL, using the query's default parameters and views named
after the tables. The tests compare the Spark results against these reference queries.
"""

from importlib import resources


def load_sql(package: str, name: str) -> str:
    """Return the contents of ``dealmill/<package>/sql/<name>.sql``."""
    return (resources.files("dealmill") / package / "sql" / f"{name}.sql").read_text(
        "utf-8"
    )
