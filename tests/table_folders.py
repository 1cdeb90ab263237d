"""Where the test tables lie, and DuckDB views of them."""

from __future__ import annotations

import os

import duckdb

TABLES = [
    "movie_ratings",
    "later_ratings",
    "movies",
    "movie_links",
    "movie_tags",
    "user_requests",
    "saved_user_factors",
    "saved_item_factors",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def duck_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the project's tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
