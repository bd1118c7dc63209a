"""Invariances: appending later bars, reordering rows, adding a symbol, repartitioning."""

import datetime as dt

from pyspark.sql import functions as F

from candela.operators.indicators import INDICATOR_COLUMNS, add_all_indicators
from candela.operators.risk import risk_summary
from candela.sources.bars import clean_daily_bars
from candela.sources.tables import read_table
from tests.synthetic import bar_rows


def frame(spark, rows):
    from candela.sources import schemas
    return spark.createDataFrame(rows, schemas.DAILY_BARS)


def indicator_rows(df):
    return {(r.symbol, r.date): tuple(r[c] for c in INDICATOR_COLUMNS) for r in df.collect()}


def same(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))


def test_appending_later_bars_changes_no_earlier_indicator(spark):
    rows = bar_rows("AAA", 1500, seed=5)
    short = indicator_rows(add_all_indicators(clean_daily_bars(frame(spark, rows[:1200]))))
    full = indicator_rows(add_all_indicators(clean_daily_bars(frame(spark, rows))))
    for k, v in short.items():
        assert all(same(a, b) for a, b in zip(v, full[k])), k


def test_row_order_partitioning_and_other_symbols_do_not_matter(spark, data_root):
    raw = read_table(spark, f"{data_root}/sf0.01", "daily_bars")
    base = {r.symbol: tuple(r) for r in risk_summary(clean_daily_bars(raw)).collect()}
    shuffled = raw.orderBy(F.rand(3)).repartition(7)
    extra = frame(spark, bar_rows("ZZZZZ", 300, seed=9, start=dt.date(2023, 1, 2)))
    again = {r.symbol: tuple(r) for r in risk_summary(clean_daily_bars(shuffled.unionByName(extra))).collect()}
    assert set(again) == set(base) | {"ZZZZZ"}
    for s, v in base.items():
        assert all(same(a, b) for a, b in zip(v[1:], again[s][1:])), s


def test_rsi_in_range_and_drawdown_never_positive(spark, data_root):
    from candela.operators.indicators import drawdown_series
    bars = clean_daily_bars(read_table(spark, f"{data_root}/odd", "daily_bars"))
    ind = add_all_indicators(bars)
    assert ind.filter((F.col("rsi_14") < 0) | (F.col("rsi_14") > 100)).count() == 0
    assert drawdown_series(bars).filter(F.col("drawdown") > 0).count() == 0
