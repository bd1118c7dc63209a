"""Value-at-risk backtest, hedge ratios, forecast strategies and the bucketed bar table, against plain Python."""

import datetime as dt
import statistics
import uuid

import numpy as np
import pytest

from candela.functions.normal import norm_ppf
from candela.operators import risk as rk
from candela.plans import forecast, risk
from tests.synthetic import bar_rows, instrument_rows, write_root


def returns_of(rows):
    return {b[1]: b[5] / a[5] - 1 for a, b in zip(rows, rows[1:])}


@pytest.fixture(scope="module")
def bars():
    flat = [(*r[:2], 5.0, 5.0, 5.0, 5.0, 5.0, *r[7:]) for r in bar_rows("FLAT=F", 100, seed=1)]
    return {"AAA": bar_rows("AAA", 330, seed=1), "BBB": bar_rows("BBB", 253, seed=2), "X=F": bar_rows("X=F", 200, seed=3),
            "Y=F": bar_rows("Y=F", 300, seed=4), "FLAT=F": flat, "NEW": bar_rows("NEW", 60, seed=5)}


@pytest.fixture(scope="module")
def root(spark, bars):
    instruments = [(*r[:2], "future" if r[0].endswith("=F") else "equity", *r[3:]) for r in instrument_rows(bars)]
    return write_root(spark, {"daily_bars": [r for rows in bars.values() for r in rows], "instruments": instruments})


def test_breaches_use_only_earlier_returns(spark, root, bars):
    got = {r.symbol: r for r in risk.var_backtest(spark, root).collect()}
    assert {s: r.n_tested for s, r in got.items()} == {"AAA": 77, "Y=F": 47}
    for symbol, row in got.items():
        r = list(returns_of(bars[symbol]).values())
        tests = [(r[i], r[i - 252:i]) for i in range(252, len(r))]
        historical = sum(x < np.quantile(past, 0.05) - 1e-12 for x, past in tests)
        parametric = sum(x < np.mean(past) + norm_ppf(0.05) * statistics.stdev(past) - 1e-12 for x, past in tests)
        assert (row.historical_breaches, row.parametric_breaches) == (historical, parametric)
        assert row.historical_rate == historical / row.n_tested


def test_hedges_over_shared_dates(spark, root, bars):
    got = {(r.symbol, r.hedge): r for r in risk.hedge_ratios(spark, root).collect()}
    # NEW has 59 returns; the flat future never moves
    assert set(got) == {(s, h) for s in ("AAA", "BBB", "X=F", "Y=F") for h in ("X=F", "Y=F") if s != h}
    for (symbol, hedge), row in got.items():
        a, b = returns_of(bars[symbol]), returns_of(bars[hedge])
        days = sorted(set(a) & set(b))
        x, y = ([r[d] for d in days] for r in (a, b))
        cov = np.cov(x, y)
        assert row.n_obs == len(days)
        assert row.hedge_ratio == pytest.approx(cov[0, 1] / cov[1, 1], rel=1e-9)
        assert row.variance_removed == pytest.approx(np.corrcoef(x, y)[0, 1] ** 2, rel=1e-9)
    for symbol in ("AAA", "BBB"):
        rows = sorted((r for r in got.values() if r.symbol == symbol), key=lambda r: r.rank)
        assert [r.rank for r in rows] == [1, 2] and rows[0].variance_removed >= rows[1].variance_removed


def test_strategies_worked_by_hand(spark):
    def row(symbol, day, predicted, actual):
        return (symbol, dt.date(2024, 1, day), 1.0, 1.0, actual, predicted, 1.0)

    scored = spark.createDataFrame([row("A", 1, 0.1, -0.2), row("B", 1, -0.1, -0.2), row("A", 2, 0.1, 0.1), row("B", 2, 0.0, 0.3),
                                    row("A", 3, -0.1, 0.5)], forecast.SCORED)
    got = {r.strategy: r for r in forecast.strategy_summary(forecast.strategy_returns(scored)).collect()}
    hold, follow = [-0.2, 0.2, 0.5], [0.0, 0.05, -0.5]
    for name, r in (("hold", hold), ("forecast", follow)):
        assert got[name].n_days == 3
        assert got[name].total_return == pytest.approx(np.prod([1 + x for x in r]) - 1)
        assert got[name].annualized_volatility == pytest.approx(statistics.stdev(r) * 252 ** 0.5)
    assert got["hold"].max_drawdown == pytest.approx(-0.2)      # the level starts at 1 before the first day
    assert got["forecast"].max_drawdown == pytest.approx(-0.5)


def test_hedges_met_in_blocks_keep_every_pair(spark, monkeypatch):
    monkeypatch.setattr(rk, "SERIES", 2)
    rng, first = np.random.default_rng(5), dt.date(2020, 1, 1)
    moves = {f"S{i}": {first + dt.timedelta(d): float(x) for d, x in enumerate(rng.normal(0.0, 0.01, 90)) if (d + i) % 9} for i in range(7)}
    # moves only on dates that no other series has, apart from one huge return
    moves["LATE"] = {first + dt.timedelta(d): 0.1 if d < 90 else float(d) for d in range(120)}
    moves["JUMP"] = {day: 1e6 if i == 3 else x for i, (day, x) in enumerate(moves["S0"].items())}
    rows = spark.createDataFrame([(s, d, x) for s, r in moves.items() for d, x in r.items()], "symbol string, date date, daily_return double")
    hedges = ["S0", "S1", "S2", "LATE", "JUMP"]
    got = {(r.symbol, r.hedge): r for r in rk.hedge_ratios(rows, spark.createDataFrame([(h,) for h in hedges], "symbol string")).collect()}
    assert set(got) == {(s, h) for s in moves for h in hedges if s != h and "LATE" not in (s, h)}
    for (s, h), row in got.items():
        days = sorted(set(moves[s]) & set(moves[h]))
        cov = np.cov([moves[s][d] for d in days], [moves[h][d] for d in days])
        assert row.n_obs == len(days) and row.hedge_ratio == pytest.approx(cov[0, 1] / cov[1, 1], rel=1e-8)
        assert row.variance_removed == pytest.approx(cov[0, 1] ** 2 / cov[0, 0] / cov[1, 1], rel=1e-8)
