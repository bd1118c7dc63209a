"""Comparing a Spark result with a DuckDB result row by row."""

from __future__ import annotations

import math
import datetime as dt

import duckdb

TABLES = ("instruments", "daily_bars", "trade_ticks", "upload_lines", "vendor_wide", "option_chain_quotes",
          "option_book", "futures_quotes")


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "is_integer") and isinstance(v, float) and math.isnan(v):
        return None
    if type(v).__name__ == "Decimal":
        return float(v)
    return v


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def assert_same_rows(got, want, key_len, columns, rel=1e-9, abs_=1e-9, context=""):
    """Rows match by key (the first ``key_len`` columns), values within tolerance."""
    gk = {r[:key_len]: r for r in got}
    wk = {r[:key_len]: r for r in want}
    assert len(gk) == len(got), f"{context}: duplicate keys in Spark result"
    assert len(wk) == len(want), f"{context}: duplicate keys in SQL result"
    missing = sorted(set(wk) - set(gk), key=str)[:5]
    extra = sorted(set(gk) - set(wk), key=str)[:5]
    assert not missing and not extra, f"{context}: missing {missing}, extra {extra}"
    bad = []
    for k, w in wk.items():
        g = gk[k]
        for c, a, b in zip(columns, g, w):
            if not _close(a, b, rel, abs_):
                bad.append((k, c, a, b))
    assert not bad, f"{context}: {len(bad)} mismatches, e.g. {bad[:5]}"
