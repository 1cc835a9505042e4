"""Result comparison helpers shared by the tests."""

from __future__ import annotations

import math
from datetime import date, datetime

import duckdb
import pandas as pd

TABLES = ("exchanges", "provision_baskets", "materials", "buildings", "workforces", "building_costs",
          "recipes", "price_board", "price_overrides", "candles_raw", "asks", "bids", "board_history", "override_edits")


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per landed table, clock in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(tz=None).replace(tzinfo=None) if False else v.replace(tzinfo=None) \
                if v.utcoffset() is None else (v - v.utcoffset()).replace(tzinfo=None)
        return v
    if isinstance(v, date):
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(records) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in records]


def _sort_key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v))
                 for v in row)


def close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def diff_rows(spark_rows: list[tuple], sql_rows: list[tuple], rel=1e-9) -> str | None:
    """None when the two bags of rows agree; otherwise a short description."""
    if len(spark_rows) != len(sql_rows):
        return f"row count {len(spark_rows)} (spark) != {len(sql_rows)} (sql)"
    left = sorted(spark_rows, key=_sort_key)
    right = sorted(sql_rows, key=_sort_key)
    for x, y in zip(left, right):
        if len(x) != len(y) or not all(close(a, b, rel) for a, b in zip(x, y)):
            return f"first difference: spark {x} vs sql {y}"
    return None


def spark_rows(df) -> list[tuple]:
    return rows_of(df.collect())


def sql_rows(con, sql: str) -> list[tuple]:
    return rows_of(con.execute(sql).fetchall())
