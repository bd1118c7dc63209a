"""Worked examples: small hand-built inputs whose results follow from the definitions."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from candela.functions import normal, scan
from candela.operators import futures as fut
from candela.operators import indicators as ind
from candela.operators import options as opt
from candela.operators import risk as rk

D0 = dt.date(2024, 1, 1)


def bars(spark, closes, symbol="AAA", highs=None, lows=None):
    rows = []
    for i, c in enumerate(closes):
        h = highs[i] if highs else c
        lo = lows[i] if lows else c
        rows.append((symbol, D0 + dt.timedelta(days=i), c, h, lo, c, 1.0))
    return spark.createDataFrame(rows, "symbol string, date date, open double, high double, low double, "
                                       "close double, volume double")


def col(df, name):
    return [r[name] for r in df.orderBy("date").collect()]


def approx(values, expected, tol=1e-6):
    assert len(values) == len(expected)
    for v, e in zip(values, expected):
        if e is None:
            assert v is None
        else:
            assert v is not None and abs(v - e) < tol, (values, expected)


CLOSES = [10.0, 11.0, 12.0, 11.0, 13.0]


def test_sma(spark):
    approx(col(ind.sma(bars(spark, CLOSES), 3), "sma"), [None, None, 11, 11.333333, 12])


def test_ema(spark):
    approx(col(ind.ema(bars(spark, CLOSES), 3), "ema"), [10, 10.5, 11.25, 11.125, 12.0625])


def test_rsi(spark):
    approx(col(ind.rsi(bars(spark, CLOSES), 2), "rsi"), [None, None, None, 42.857143, 82.608696])


def test_bollinger(spark):
    row = ind.bollinger_bands(bars(spark, CLOSES), 3).orderBy("date").collect()[2]
    approx([row.bb_upper, row.bb_mid, row.bb_lower], [13, 11, 9])


def test_drawdown(spark):
    dd = col(ind.drawdown_series(bars(spark, CLOSES)), "drawdown")
    assert min(dd) == pytest.approx(-1 / 12)
    assert dd[0] == 0 and all(d <= 0 for d in dd)


def test_atr_and_stochastic(spark):
    df = bars(spark, [10.0, 13.0, 12.0], highs=[11.0, 14.0, 13.0], lows=[9.0, 12.0, 12.0])
    out = ind.atr(df, 2)
    approx(col(out, "true_range"), [2, 4, 1])
    approx(col(out, "atr"), [None, 3.333333, 2])
    st = ind.stochastic_oscillator(df, 2, 2)
    approx(col(st, "stoch_k"), [None, 80, 0])
    approx(col(st, "stoch_d"), [None, None, 40])


def test_flat_bars_give_nulls_without_errors(spark):
    df = ind.add_all_indicators(bars(spark, [5.0] * 60))
    last = df.orderBy(F.col("date").desc()).first()
    assert last.rsi_14 is None and last.stoch_k is None
    assert last.volatility_20 == 0.0


def test_zero_close_gives_null_next_return(spark):
    r = col(ind.daily_return(bars(spark, [10.0, 0.0, 5.0])), "daily_return")
    assert r[0] is None and r[1] == -1.0 and r[2] is None


def returns_frame(spark, values, symbol="AAA"):
    return spark.createDataFrame([(symbol, D0 + dt.timedelta(days=i), v) for i, v in enumerate(values)],
                                 "symbol string, date date, daily_return double")


def test_return_statistics(spark):
    df = returns_frame(spark, [-0.04, -0.02, 0.0, 0.01, 0.03])
    r = F.col("daily_return")
    row = df.groupBy("symbol").agg(
        rk.historical_var_expr(r).alias("hv"), rk.parametric_var_expr(r).alias("pv"),
        rk.sharpe_expr(r).alias("sh"), rk.sortino_expr(r).alias("so"), rk.volatility_expr(r).alias("vol"),
        rk.beta_expr(r, r).alias("beta")).first()
    approx([row.hv, row.pv, row.sh, row.so, row.vol, row.beta], [0.036, 0.048441, -2.490059, -4.757250, 0.428906, 1.25])


def test_single_negative_return_leaves_sortino_null(spark):
    df = returns_frame(spark, [-0.01, 0.02, 0.03])
    assert df.groupBy("symbol").agg(rk.sortino_expr(F.col("daily_return")).alias("s")).first().s is None


def book(spark, rows):
    return spark.createDataFrame(rows, "contract_id long, option_type string, spot double, strike double, days int, "
                                       "rate double, sigma double, div_yield double")


def test_option_values_and_greeks(spark):
    df = opt.with_valuation(book(spark, [(1, "call", 100.0, 100.0, 365, 0.05, 0.2, 0.0),
                                         (2, "put", 100.0, 100.0, 365, 0.05, 0.2, 0.0),
                                         (3, "call", 110.0, 100.0, 0, 0.05, 0.2, 0.0),
                                         (4, None, 100.0, 100.0, 30, 0.05, 0.2, 0.0),
                                         (5, "Call", 100.0, 100.0, 365, 0.05, 0.2, 0.0)]))
    rows = {r.contract_id: r for r in df.collect()}
    c, p, e = rows[1], rows[2], rows[3]
    approx([c.price, c.delta, c.gamma, c.vega, c.theta, c.rho],
           [10.450584, 0.636831, 0.018762, 0.375240, -0.017573, 0.532325])
    approx([p.price, p.delta, p.theta, p.rho], [5.573526, -0.363169, -0.004542, -0.418905])
    approx([e.price, e.delta, e.gamma, e.vega, e.theta, e.rho], [10, 0, 0, 0, 0, 0])
    assert rows[4].price is None and rows[4].delta is None
    assert rows[5].price == pytest.approx(p.price)  # anything but exactly 'call' is a put


def test_put_call_parity(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(200):
        s, k = rnd.uniform(20, 200), rnd.uniform(20, 200)
        args = (s, k, rnd.randint(1, 800), rnd.uniform(0, 0.1), rnd.uniform(0.05, 1.2), rnd.uniform(0, 0.05))
        rows += [(2 * i, "call", *args), (2 * i + 1, "put", *args)]
    df = opt.with_price(book(spark, rows)).orderBy("contract_id").collect()
    for c, p in zip(df[0::2], df[1::2]):
        t = c.t_years
        parity = c.spot * math.exp(-c.div_yield * t) - c.strike * math.exp(-c.rate * t)
        assert c.price - p.price == pytest.approx(parity, abs=1e-9)


def test_implied_volatility_round_trip(spark):
    q = spark.createDataFrame([(10.450584, 100.0), (1.0, 100.0), (101.0, 100.0)], "m double, s double")
    iv = opt.implied_volatility(F.col("m"), F.col("s"), F.lit(100.0), F.lit(1.0), F.lit(0.05), F.lit(0.0),
                                F.lit(True))
    got = [r.iv for r in q.select(iv.alias("iv")).collect()]
    assert got[0] == pytest.approx(0.2, abs=1e-6)
    assert got[1] is None and got[2] is None


def test_futures_formulas(spark):
    q = spark.createDataFrame([(1, 100.0, 101.0, 0.065, 0.012, 45)],
                              "quote_id long, spot double, futures double, rate double, div_yield double, days int")
    row = fut.with_mispricing(fut.with_basis(q)).first()
    assert row.basis == pytest.approx(1.0) and row.state == "Contango"
    assert row.basis_pct == pytest.approx(0.01)
    assert row.fair_value == pytest.approx(100.655564, abs=1e-6)
    assert row.mispricing == pytest.approx(0.344436, abs=1e-6)


def test_normal_cdf_against_erfc():
    for i in range(-4000, 4001):
        x = i / 100.0
        assert abs(normal.norm_cdf_py(x) - 0.5 * math.erfc(-x / math.sqrt(2))) < 1e-14


def test_blocked_scan_matches_recurrence_on_long_series(spark):
    rnd = random.Random(42)
    closes, p = [], 100.0
    for _ in range(20_000):
        p *= math.exp(rnd.gauss(0, 0.01))
        closes.append(p)
    df = bars(spark, closes)
    got = col(ind.ema(df, 9), "ema")
    a = 2 / 10
    y = closes[0]
    for i, c in enumerate(closes):
        y = c if i == 0 else (1 - a) * y + a * c
        assert got[i] == pytest.approx(y, rel=1e-10)
    atr = col(ind.atr(df.withColumn("high", F.col("close") * 1.01).withColumn("low", F.col("close") * 0.99), 14), "atr")
    assert all(math.isfinite(v) for v in atr[13:])


def test_block_size_bounds():
    for d in (0.5, 0.9, 0.99, 0.999):
        b = scan.block_size([d])
        assert 45 <= -b * math.log(d) <= 575
