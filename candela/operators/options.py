"""European option valuation under the lognormal model with a dividend yield.

Everything is a column expression, so a whole book is valued in one
projection inside whole-stage codegen; the contract table is never shuffled.
Notation: ``T = days/365``; ``w`` is +1 for a call (option_type exactly
``'call'``) and -1 otherwise; ``Dq = exp(-q*T)``, ``Dr = exp(-r*T)``.

At expiry (``T <= 0``) or zero volatility the price is the undiscounted
intrinsic value and every Greek is 0. Any NULL input gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

import numpy as np
import pandas as pd

from candela.functions.normal import norm_cdf, norm_cdf_np, norm_pdf

DAYS_PER_YEAR = 365.0
IV_LOW = 1e-4
IV_HIGH = 5.0
AT_ONCE = 16      # contracts revalued together: their arrays stay in the processor's cache
IV_STEPS = 52     # bisection halvings: the bracket shrinks below 2e-15


def is_call(option_type: Column) -> Column:
    """True only for exactly 'call'; NULL stays NULL."""
    return option_type == F.lit("call")


def _sign(call: Column) -> Column:
    return F.when(call, F.lit(1.0)).otherwise(F.lit(-1.0))


def bs_price(spot: Column, strike: Column, t: Column, rate: Column, sigma: Column, q: Column,
             call: Column) -> Column:
    """Black-Scholes-Merton value; ``t`` in years."""
    w = _sign(call)
    inputs_present = (spot.isNotNull() & strike.isNotNull() & t.isNotNull() & rate.isNotNull()
                      & sigma.isNotNull() & q.isNotNull() & call.isNotNull())
    degenerate = (t <= 0) | (sigma <= 0)
    intrinsic = F.greatest(F.lit(0.0), w * (spot - strike))
    sqrt_t = F.sqrt(F.when(t > 0, t))
    vol_t = sigma * sqrt_t
    d1 = F.try_divide(F.log(F.when((spot > 0) & (strike > 0), F.try_divide(spot, strike)))
                      + (rate - q + sigma * sigma / 2.0) * t, vol_t)
    d2 = d1 - vol_t
    value = w * (spot * F.exp(-q * t) * norm_cdf(w * d1) - strike * F.exp(-rate * t) * norm_cdf(w * d2))
    return F.when(inputs_present, F.when(degenerate, intrinsic).otherwise(value))


def _prepare(book: DataFrame, spot: str, strike: str, days: str, rate: str, sigma: str, q: str,
             option_type: str) -> DataFrame:
    """Adds the shared intermediates (``__`` columns) of price and Greeks.

    Each is its own column so the normal CDF is generated once per argument;
    inlining everything into one expression overflows the 64 KB method limit
    of generated code and falls out of whole-stage codegen.
    """
    s, k, r, v, qq = F.col(spot), F.col(strike), F.col(rate), F.col(sigma), F.col(q)
    call = is_call(F.col(option_type))
    t = F.col(days).cast("double") / F.lit(DAYS_PER_YEAR)
    present = (s.isNotNull() & k.isNotNull() & t.isNotNull() & r.isNotNull() & v.isNotNull()
               & qq.isNotNull() & call.isNotNull())
    df = book.withColumns({
        "is_call": call,
        "t_years": t,
        "__w": _sign(call),
        "__sqrt_t": F.sqrt(F.when(t > 0, t)),
        "__ok": present,
        "__zero": (t <= 0) | (v <= 0),
        "__dq": F.exp(-qq * t),
        "__dr": F.exp(-r * t),
    })
    tt, sq = F.col("t_years"), F.col("__sqrt_t")
    df = df.withColumn("__d1", F.try_divide(F.log(F.when((s > 0) & (k > 0), F.try_divide(s, k)))
                                            + (r - qq + v * v / 2.0) * tt, v * sq))
    df = df.withColumns({"__x1": F.col("__w") * F.col("__d1"),
                         "__x2": F.col("__w") * (F.col("__d1") - v * sq)})
    return df.withColumns({"__nd1": norm_cdf(F.col("__x1")), "__nd2": norm_cdf(F.col("__x2")),
                           "__pdf": norm_pdf(F.col("__d1"))})


def _finish(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("__")])


def _price_expr(spot: str, strike: str) -> Column:
    s, k, w = F.col(spot), F.col(strike), F.col("__w")
    intrinsic = F.greatest(F.lit(0.0), w * (s - k))
    value = w * (s * F.col("__dq") * F.col("__nd1") - k * F.col("__dr") * F.col("__nd2"))
    return F.when(F.col("__ok"), F.when(F.col("__zero"), intrinsic).otherwise(value))


def with_price(book: DataFrame, spot="spot", strike="strike", days="days", rate="rate", sigma="sigma",
               q="div_yield", option_type="option_type") -> DataFrame:
    """Adds ``is_call``, ``t_years`` and ``price``."""
    df = _prepare(book, spot, strike, days, rate, sigma, q, option_type)
    return _finish(df.withColumn("price", _price_expr(spot, strike)))


def _greek_exprs(spot: str, strike: str, rate: str, sigma: str, q: str) -> dict[str, Column]:
    s, k, r, v, qq = F.col(spot), F.col(strike), F.col(rate), F.col(sigma), F.col(q)
    w, tt, sq = F.col("__w"), F.col("t_years"), F.col("__sqrt_t")
    dq, dr, pdf, nd1, nd2 = (F.col(c) for c in ("__dq", "__dr", "__pdf", "__nd1", "__nd2"))
    greeks = {
        "delta": w * dq * nd1,
        "gamma": F.try_divide(dq * pdf, s * v * sq),
        "vega": s * dq * pdf * sq / 100.0,
        "theta": (-F.try_divide(s * dq * pdf * v, 2.0 * sq) - w * r * k * dr * nd2 + w * qq * s * dq * nd1)
                 / DAYS_PER_YEAR,
        "rho": w * k * tt * dr * nd2 / 100.0,
    }
    return {name: F.when(F.col("__ok"), F.when(F.col("__zero"), F.lit(0.0)).otherwise(expr))
            for name, expr in greeks.items()}


def with_greeks(book: DataFrame, spot="spot", strike="strike", days="days", rate="rate", sigma="sigma",
                q="div_yield", option_type="option_type") -> DataFrame:
    """Adds delta, gamma, vega (per vol point), theta (per day) and rho (per rate point)."""
    keep = set(book.columns)
    df = _prepare(book, spot, strike, days, rate, sigma, q, option_type)
    df = _finish(df.withColumns(_greek_exprs(spot, strike, rate, sigma, q)))
    return df.drop(*[c for c in ("is_call", "t_years") if c not in keep])


def with_valuation(book: DataFrame, spot="spot", strike="strike", days="days", rate="rate", sigma="sigma",
                   q="div_yield", option_type="option_type") -> DataFrame:
    """Price and all five Greeks from one set of intermediates."""
    df = _prepare(book, spot, strike, days, rate, sigma, q, option_type)
    exprs = {"price": _price_expr(spot, strike), **_greek_exprs(spot, strike, rate, sigma, q)}
    return _finish(df.withColumns(exprs))


def bs_price_np(spot, strike, t, rate, sigma, q, call):
    """Vectorised price for ``t > 0`` and ``sigma > 0`` (NumPy arrays; ``call`` boolean)."""
    import numpy as np

    w = np.where(call, 1.0, -1.0)
    vol_t = sigma * np.sqrt(t)
    with np.errstate(divide="ignore", invalid="ignore"):
        d1 = (np.log(spot / strike) + (rate - q + sigma * sigma / 2.0) * t) / vol_t
    d2 = d1 - vol_t
    return w * (spot * np.exp(-q * t) * norm_cdf_np(w * d1) - strike * np.exp(-rate * t) * norm_cdf_np(w * d2))


def summed_prices(spot, strike, t, rate, sigma, q, call, moves):
    """For each of ``moves``, the value of all contracts together once every spot has moved by that fraction.

    Takes arrays with ``t > 0``. A few contracts at a time meet all moves, so memory does not grow with the book.
    """
    import numpy as np

    total = np.zeros(len(moves))
    for i in range(0, len(spot), AT_ONCE):
        s, k, tt, r, v, qq, c = (x[i:i + AT_ONCE, None] for x in (spot, strike, t, rate, sigma, q, call))
        moved, still = s * (1.0 + moves), v[:, 0] <= 0
        value = bs_price_np(moved, k, tt, r, np.where(v <= 0, 1.0, v), qq, c)
        value[still] = np.maximum(0.0, np.where(c, 1.0, -1.0) * (moved - k))[still]
        total += value.sum(axis=0)
    return total


def solve_implied_volatility(market, spot, strike, t, rate, q, call, low: float = IV_LOW, high: float = IV_HIGH,
                             steps: int = IV_STEPS):
    """Bisection for the volatility repricing ``market``; NaN where there is no root.

    The price rises with sigma, so the bracket ``[low, high]`` holds the
    unique root exactly when ``price(low) <= market <= price(high)``.
    """
    import numpy as np

    market, spot, strike, t, rate, q = (np.asarray(v, dtype="float64") for v in (market, spot, strike, t, rate, q))
    call = np.asarray(call, dtype=bool)
    ok = (t > 0) & (market > 0) & (spot > 0) & (strike > 0)
    safe_t = np.where(ok, t, 1.0)
    lo = np.full(market.shape, low)
    hi = np.full(market.shape, high)
    p_lo = bs_price_np(spot, strike, safe_t, rate, lo, q, call)
    p_hi = bs_price_np(spot, strike, safe_t, rate, hi, q, call)
    ok &= (p_lo <= market) & (market <= p_hi)
    for _ in range(steps):
        mid = (lo + hi) / 2.0
        above = bs_price_np(spot, strike, safe_t, rate, mid, q, call) > market
        hi = np.where(above, mid, hi)
        lo = np.where(above, lo, mid)
    return np.where(ok, (lo + hi) / 2.0, np.nan)


@F.pandas_udf(T.DoubleType())
def _implied_volatility_udf(market: pd.Series, spot: pd.Series, strike: pd.Series, t: pd.Series,
                            rate: pd.Series, q: pd.Series, call: pd.Series) -> pd.Series:
    iv = solve_implied_volatility(market.to_numpy("float64", na_value=np.nan), spot.to_numpy("float64", na_value=np.nan),
                                  strike.to_numpy("float64", na_value=np.nan), t.to_numpy("float64", na_value=np.nan),
                                  rate.to_numpy("float64", na_value=np.nan), q.to_numpy("float64", na_value=np.nan),
                                  call.fillna(False).to_numpy(bool))
    return pd.Series(iv).where(~np.isnan(iv), None)


def implied_volatility(market: Column, spot: Column, strike: Column, t: Column, rate: Column, q: Column,
                       call: Column) -> Column:
    """The sigma in ``[1e-4, 5]`` whose model price equals ``market``, NULL when none.

    NULL when ``t <= 0``, the market price is missing or not positive, the
    spot is missing, or the price lies outside the bracket. The 52-step
    bisection runs vectorised over each Arrow batch (one NumPy pass per
    step for the whole batch): a loop of that length is interpreted, row
    by row, as a Spark higher-order function, and is far slower there.
    """
    return _implied_volatility_udf(market, spot, strike, t, rate, q, call)


def payoff_grid(priced: DataFrame, points: int = 100, low: float = 0.6, high: float = 1.4) -> DataFrame:
    """Profit at expiry of one long unit at ``points`` spot levels from ``low*S`` to ``high*S``.

    Explodes inside the scan's task: no shuffle, and contracts without a
    price give no rows.
    """
    step = (high - low) / (points - 1)
    w = F.when(F.col("is_call"), F.lit(1.0)).otherwise(F.lit(-1.0))
    # exploding a NULL array gives no rows: contracts without a price drop out
    # without a Filter that would repeat the whole price expression
    grid = F.when(F.col("price").isNotNull(), F.sequence(F.lit(0), F.lit(points - 1)))
    return (priced.select("contract_id", "strike", "spot", "price", "is_call", F.explode(grid).alias("point"))
            .withColumn("underlying", F.col("spot") * (F.lit(low) + F.lit(step) * F.col("point")))
            .withColumn("payoff", F.greatest(w * (F.col("underlying") - F.col("strike")), F.lit(0.0)) - F.col("price"))
            .select("contract_id", F.col("point").cast("int").alias("point"), "underlying", "payoff"))
