"""Row comparison between a Spark result and a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

TABLES = ("payments", "payment_scores", "payment_feed", "checkout_events", "merchants", "alert_settings")


def duckdb_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, bool):
        return int(v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, round(x, 6)) if isinstance(x, float) else (1, str(x)) for x in row)


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_duckdb(con, sql: str, cols: list[str]) -> list[tuple]:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    data = res.fetchall()
    missing = [c for c in cols if c not in names]
    if missing:
        raise AssertionError(f"SQL lacks columns {missing}; has {names}")
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(r[i]) for i in idx) for r in data]


def same_rows(a: list[tuple], b: list[tuple], rel: float = 1e-6, abs_tol: float = 1e-9) -> str | None:
    """None when both hold the same rows (floats within tolerance); else a description."""
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    sa, sb = sorted(a, key=_key), sorted(b, key=_key)
    for ra, rb in zip(sa, sb):
        for x, y in zip(ra, rb):
            if isinstance(x, bool) or isinstance(y, bool):
                x, y = (int(x) if x is not None else None), (int(y) if y is not None else None)
            if isinstance(x, (int, float)) and isinstance(y, (int, float)):
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                    return f"value differs: {ra} vs {rb}"
            elif x != y:
                return f"value differs: {ra} vs {rb}"
    return None
