"""Risk of an option book and implied volatility curves, worked out in plain Python on invented contracts."""

import datetime as dt

import numpy as np
import pytest

from candela.operators.options import bs_price_np
from candela.plans import option_risk
from tests.synthetic import bar_rows, write_root

NOW = dt.datetime(2024, 1, 2)


def contract(number, symbol, kind, strike, days=30, spot=100.0, sigma=0.2):
    return (number, symbol, kind, spot, strike, days, 0.05, sigma, 0.01, None, NOW)


def price(c, spot):
    return float(bs_price_np(np.array([spot]), c[4], c[5] / 365, c[6], c[7], c[8], np.array([c[2] == "call"]))[0])


def test_book_is_revalued_in_every_scenario(spark):
    bars = {"AAA": bar_rows("AAA", 60, seed=1), "^BRDX": bar_rows("^BRDX", 80, seed=2)}
    book = [contract(1, "AAA", "call", 95.0), contract(2, "AAA", "put", 105.0), contract(3, "^BRDX", "put", 90.0),
            contract(4, "NONE", "call", 100.0), contract(5, "AAA", "call", 100.0, days=0), contract(6, "AAA", "call", 100.0, spot=None)]
    root = write_root(spark, {"daily_bars": [r for rows in bars.values() for r in rows], "option_book": book})
    got = {(r.level, r.symbol): r for r in option_risk.option_book_var(spark, root).collect()}
    assert set(got) == {("underlying", "AAA"), ("underlying", "^BRDX"), ("underlying", "NONE"), ("book", None)}
    returns = {s: {b[1]: b[5] / a[5] - 1 for a, b in zip(rows, rows[1:])} for s, rows in bars.items()}

    def pnl(contracts, day):
        return sum(price(c, 100 * (1 + returns.get(c[1], {}).get(day, 0.0))) - price(c, 100.0) for c in contracts)

    for key, held, days in ((("underlying", "AAA"), book[:2], returns["AAA"]), (("book", None), book[:4], returns["^BRDX"])):
        row, results = got[key], {day: pnl(held, day) for day in days}
        assert (row.n_contracts, row.n_scenarios) == (len(held), len(days))
        assert row.value == pytest.approx(sum(price(c, 100.0) for c in held))
        assert row.historical_var == pytest.approx(-np.quantile(list(results.values()), 0.05), abs=1e-6)
        assert row.worst_date == min(results, key=results.get) and row.worst_pnl == pytest.approx(min(results.values()), abs=1e-6)
        assert row.historical_var <= row.value
    none = got["underlying", "NONE"]
    assert (none.n_contracts, none.n_scenarios, none.historical_var, none.worst_date) == (1, 0, None, None)


def test_curve_takes_the_nearest_strikes(spark):
    day, expiry = dt.date(2020, 3, 31), dt.date(2020, 6, 29)

    def quote(number, kind, strike, sigma, last=None):
        c = (0, "AAA", kind, 100.0, strike, 90, 0.065, sigma, 0.0)
        return (number, "C", "AAA", day, 100.0, expiry, kind, strike, last or price(c, 100.0), None, None, None, None, None)

    quotes = [quote(1, "call", 98.0, 0.2), quote(2, "put", 102.0, 0.3), quote(3, "call", 103.0, 0.9), quote(4, "call", 100.0, 0.2, last=500.0)]
    bars = bar_rows("AAA", 120, seed=1)
    row, = option_risk.implied_volatility_curve(spark, write_root(spark, {"option_chain_quotes": quotes, "daily_bars": bars})).collect()
    closes = [b[5] for b in bars if b[1] <= day][-21:]
    realized = np.std(np.diff(closes) / closes[:-1], ddof=1) * 252 ** 0.5
    assert (row.days, row.n_quotes) == (90, 2)
    assert row.atm_iv == pytest.approx(0.25, rel=1e-6)
    assert row.realized_volatility == pytest.approx(realized, rel=1e-9) and row.premium == pytest.approx(0.25 - realized, rel=1e-5)


def test_a_busy_underlying_is_revalued_in_parts(spark, monkeypatch):
    monkeypatch.setattr(option_risk, "PART", 3)
    book = [(i, "AAA", 100.0, 80.0 + i, 30, 0.05, 0.0 if i % 5 == 0 else 0.2, 0.01, "call" if i % 2 else "put", 1.0) for i in range(40)]
    moves = [(s, dt.date(2020, 1, d), d / 100 - 0.1) for s in ("AAA", "BBB") for d in range(1, 20)]
    got = option_risk.scenario_gains(
        spark.createDataFrame(book, "contract_id long, symbol string, spot double, strike double, days int, rate double, "
                                    "sigma double, div_yield double, option_type string, value double"),
        spark.createDataFrame(moves, "symbol string, date date, daily_return double")).collect()

    def value(c, spot):
        if c[6] == 0:
            return max(0.0, spot - c[3] if c[8] == "call" else c[3] - spot)
        return price((0, "AAA", c[8], 100.0, c[3], c[4], c[5], c[6], c[7]), spot)

    assert {(r.symbol, r.date): pytest.approx(r.pnl, abs=1e-9) for r in got} == {
        (s, day): sum(value(c, 100.0 * (1 + r)) - 1.0 for c in book) for s, day, r in moves if s == "AAA"}
