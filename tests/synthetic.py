"""Small synthetic raw tables written to a temporary root, for jobs that read tables by path."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from candela.sources import schemas


def bar_rows(symbol: str, n: int, seed: int, start=dt.date(2020, 1, 6), ar_lag: int = 2, phi: float = 0.8):
    """Weekday bars whose returns follow r[t] = phi * r[t - ar_lag] + noise (invented prices)."""
    rnd = random.Random(seed)
    fetched = dt.datetime(2025, 1, 2, 0, 0, 0)
    rets = [rnd.gauss(0, 0.01) for _ in range(ar_lag)]
    for t in range(ar_lag, n):
        rets.append(phi * rets[t - ar_lag] + rnd.gauss(0, 0.004))
    rows, close, day = [], 100.0, start
    for t in range(n):
        while day.weekday() >= 5:
            day += dt.timedelta(days=1)
        prev, close = close, close * (1 + rets[t])
        hi, lo = max(prev, close) * 1.003, min(prev, close) * 0.997
        rows.append((symbol, day, prev, hi, lo, close, close, 1000.0 + t, fetched))
        day += dt.timedelta(days=1)
    return rows


def write_root(spark, tables: dict) -> str:
    """Write ``{table: rows}`` as ``<root>/<table>.parquet`` under a new folder; returns the root."""
    root = tempfile.mkdtemp(prefix="candela-synth-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.BY_NAME[name]).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def instrument_rows(symbols):
    return [(s, f"{s} Corp", "equity", i + 1, 1e6, "USD", None, dt.date(2000, 1, 3)) for i, s in enumerate(symbols)]


