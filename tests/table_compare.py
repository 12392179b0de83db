"""Comparing results: values made comparable, and SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

TABLES = [
    "order_export", "return_export", "region_managers", "name_labels", "name_counts",
    "customer_patches", "export_lines", "change_requests", "role_members", "access_grants",
    "catalog_tables",
]


def normalise(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        return format(value.normalize(), "f") if value != 0 else "0"
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def norm_rows(rows):
    return [tuple(normalise(v) for v in r) for r in rows]


class SqlOracle:
    """Runs a plain SQL statement in DuckDB over the Parquet tables of one folder."""

    def __init__(self, data_dir: str):
        import duckdb

        self.con = duckdb.connect()
        self.con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            path = os.path.join(data_dir, f"{t}.parquet")
            if os.path.exists(path):
                self.con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")

    def rows(self, sql: str):
        return self.con.execute(sql).fetchall()
