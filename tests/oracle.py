"""Run DuckDB statements over the same Parquet tables a query reads."""

from __future__ import annotations

import os

import duckdb

TABLES = ("shop_events", "event_messages", "event_csv_lines")


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()
