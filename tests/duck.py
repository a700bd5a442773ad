"""DuckDB connection with the landed tables of one folder registered as views."""

from __future__ import annotations

from pathlib import Path

import duckdb

from icecap.sources.feeds import SCHEMAS


def connect(folder: str):
    con = duckdb.connect()
    for name in SCHEMAS:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
