"""The folders of test tables, and DuckDB views over one of them."""

from __future__ import annotations

import os

import duckdb

TABLES = ["order_lines", "sku_catalog", "warehouse_sites", "export_lines"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
