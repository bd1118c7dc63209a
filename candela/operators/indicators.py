"""Technical indicators over per-symbol bar series.

Every window counts bars, not calendar days (``rowsBetween``), and is
partitioned by ``symbol`` and ordered by the bar order column. Rolling
statistics are NULL until the window is full, as in pandas. Exponential
means go through :mod:`candela.functions.scan`.

Input bars must be clean (no NULL price), one row per ``(symbol, order)``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions import scan

TRADING_DAYS = 252

INDICATOR_COLUMNS = (
    "sma_20", "sma_50", "ema_20", "rsi_14", "macd", "macd_signal", "macd_hist",
    "bb_upper", "bb_mid", "bb_lower", "atr_14", "stoch_k", "stoch_d",
    "daily_return", "volatility_20",
)

#: what the exponential means need to go on from a bar; ``position`` counts bars from 0
STATE_COLUMNS = ("position", "fast_mean", "slow_mean", "gain_sum", "loss_sum", "range_sum")
LONGEST_WINDOW = 50


def _w(order: str, key: str = "symbol") -> Window:
    return Window.partitionBy(key).orderBy(order)


def trailing(order: str, n: int, key: str = "symbol") -> Window:
    """The last ``n`` rows, this one included."""
    return _w(order, key).rowsBetween(1 - n, Window.currentRow)


def full_window(agg, x: str, n: int, order: str, key: str = "symbol") -> Column:
    """``agg(x)`` over the last ``n`` rows, NULL unless all ``n`` values are present."""
    w = trailing(order, n, key)
    return F.when(F.count(F.col(x)).over(w) == n, agg(F.col(x)).over(w))


def with_index(df: DataFrame, order: str = "date", key: str = "symbol", name: str = "i") -> DataFrame:
    """Dense 0-based position in series order (the scan index)."""
    return df.withColumn(name, (F.row_number().over(_w(order, key)) - 1).cast("long"))


def simple_return(close: str = "close", order: str = "date", key: str = "symbol") -> Column:
    """``close / previous close - 1``; NULL on the first bar and after a zero close."""
    return F.try_divide(F.col(close), F.lag(close).over(_w(order, key))) - F.lit(1.0)


def daily_return(bars: DataFrame, order: str = "date") -> DataFrame:
    return bars.withColumn("daily_return", simple_return("close", order))


def sma(bars: DataFrame, n: int = 20, x: str = "close", out: str = "sma", order: str = "date") -> DataFrame:
    return bars.withColumn(out, full_window(F.avg, x, n, order))


def bollinger_bands(bars: DataFrame, n: int = 20, k: float = 2.0, x: str = "close", order: str = "date") -> DataFrame:
    mid = full_window(F.avg, x, n, order)
    sd = full_window(F.stddev_samp, x, n, order)
    return (bars.withColumns({"bb_mid": mid, "__sd": sd})
            .withColumns({"bb_upper": F.col("bb_mid") + F.lit(k) * F.col("__sd"),
                          "bb_lower": F.col("bb_mid") - F.lit(k) * F.col("__sd")})
            .drop("__sd"))


def stochastic_oscillator(bars: DataFrame, k: int = 14, d: int = 3, order: str = "date") -> DataFrame:
    lowest = full_window(F.min, "low", k, order)
    highest = full_window(F.max, "high", k, order)
    stoch_k = F.lit(100.0) * F.try_divide(F.col("close") - lowest, highest - lowest)
    return (bars.withColumn("stoch_k", stoch_k)
            .withColumn("stoch_d", full_window(F.avg, "stoch_k", d, order)))


def rolling_volatility(bars: DataFrame, n: int = 20, periods: int = TRADING_DAYS, order: str = "date",
                       ret: str = "daily_return", out: str = "volatility_20") -> DataFrame:
    if ret not in bars.columns:
        bars = bars.withColumn(ret, simple_return("close", order))
    return bars.withColumn(out, full_window(F.stddev_samp, ret, n, order) * F.lit(math.sqrt(periods)))


def ema(bars: DataFrame, span: int = 20, x: str = "close", out: str = "ema", order: str = "date") -> DataFrame:
    df = with_index(bars, order, name="__i")
    return scan.recursive_ewm(df, x, 2.0 / (span + 1), out, index="__i").drop("__i")


def macd(bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9, x: str = "close",
         order: str = "date") -> DataFrame:
    df = with_index(bars, order, name="__i")
    df = scan.decayed_sums(df, {"__fast": scan.recursive_terms(F.col(x), 2.0 / (fast + 1), "__i"),
                                "__slow": scan.recursive_terms(F.col(x), 2.0 / (slow + 1), "__i")}, "__i", keep_blocks=True)
    df = df.withColumn("macd", F.col("__fast") - F.col("__slow"))
    df = scan.recursive_ewm(df, "macd", 2.0 / (signal + 1), "macd_signal", index="__i")
    return (df.withColumn("macd_hist", F.col("macd") - F.col("macd_signal"))
            .drop("__i", "__fast", "__slow"))


def rsi(bars: DataFrame, n: int = 14, x: str = "close", out: str = "rsi", order: str = "date") -> DataFrame:
    """``100 - 100/(1 + G/L)`` with G, L adjusted exponential means of gains and losses.

    Moves start at bar 2. A first-bar move of 0 adds nothing to either sum,
    and the two normalisers are equal, so G/L is the ratio of the decayed sums.
    NULL before bar n+1 and while no loss has occurred.
    """
    df = with_index(bars, order, name="__i")
    move = F.coalesce(F.col(x) - F.lag(x).over(_w(order)), F.lit(0.0))
    df = df.withColumns({"__gain": F.greatest(move, F.lit(0.0)), "__loss": F.greatest(-move, F.lit(0.0))})
    d = 1.0 - 1.0 / n
    df = scan.decayed_sums(df, {"__g": (F.col("__gain"), d), "__l": (F.col("__loss"), d)}, index="__i")
    ratio = F.try_divide(F.col("__g"), F.when(F.col("__l") > 0, F.col("__l")))
    value = F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + ratio)
    return (df.withColumn(out, F.when(F.col("__i") >= n, value))
            .drop("__i", "__gain", "__loss", "__g", "__l"))


def true_range(order: str = "date") -> Column:
    prev = F.lag("close").over(_w(order))
    hl = F.col("high") - F.col("low")
    # greatest() skips NULL, so bar 1 (no previous close) falls back to high - low
    return F.greatest(hl, F.abs(F.col("high") - prev), F.abs(F.col("low") - prev))


def atr(bars: DataFrame, n: int = 14, out: str = "atr", order: str = "date") -> DataFrame:
    df = with_index(bars, order, name="__i").withColumn("true_range", true_range(order))
    df = scan.adjusted_ewm(df, "true_range", 1.0 / n, out, index="__i")
    return df.withColumn(out, F.when(F.col("__i") >= n - 1, F.col(out))).drop("__i")


def drawdown_series(bars: DataFrame, order: str = "date") -> DataFrame:
    """Growth over the first close and drawdown from the running peak of growth."""
    cum = _w(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    growth = F.try_divide(F.col("close"), F.first("close").over(cum))
    df = bars.withColumn("growth", growth)
    peak = F.max("growth").over(cum)
    return df.withColumn("drawdown", F.try_divide(F.col("growth"), F.when(peak != 0, peak)) - F.lit(1.0))


def add_all_indicators(bars: DataFrame, order: str = "date", resumable: bool = False) -> DataFrame:
    """Appends the fifteen standard indicator columns; drops no rows.

    sma 20/50, ema 20, rsi 14, macd 12/26/9, bollinger 20/2, atr 14,
    stochastic 14/3, daily return and 20-bar annualised volatility.

    With ``resumable``, bars also carry ``STATE_COLUMNS``. Rows that come with a
    ``position`` are earlier results: if a symbol's last ``LONGEST_WINDOW`` of
    them stand before its new bars, those get the values of a run over its whole
    history. The indicators of the earlier rows themselves are then not meant
    for use.
    """
    values = [c for c in bars.columns if c not in INDICATOR_COLUMNS + STATE_COLUMNS]
    w = _w(order)
    df = bars.withColumn("__n", (F.row_number().over(w) - 1).cast("long"))
    old = F.col("__old")
    if resumable and "position" in bars.columns:
        df = df.withColumns({"__old": F.col("position").isNotNull(),
                             "__i": F.col("__n") + F.coalesce(F.first("position").over(w), F.lit(0))})
        df = df.withColumn("__start", old & ~F.coalesce(F.lead("__old").over(w), F.lit(False)))
        df = df.withColumns({f"__from_{c}": F.col(c) for c in ("ema_20", "macd_signal", *STATE_COLUMNS[1:])})

        def resumed(term: tuple[Column, float], state: str) -> tuple[Column, float]:
            u, decay = term
            return F.when(F.col("__start"), F.col(f"__from_{state}")).when(old, 0.0).otherwise(u), decay
    else:
        df = df.withColumn("__i", F.col("__n"))

        def resumed(term: tuple[Column, float], state: str) -> tuple[Column, float]:
            return term
    prev = F.lag("close").over(w)
    move = F.coalesce(F.col("close") - prev, F.lit(0.0))
    hl = F.col("high") - F.col("low")
    df = df.withColumns({
        "daily_return": F.try_divide(F.col("close"), prev) - F.lit(1.0),
        "__gain": F.greatest(move, F.lit(0.0)),
        "__loss": F.greatest(-move, F.lit(0.0)),
        "true_range": F.greatest(hl, F.abs(F.col("high") - prev), F.abs(F.col("low") - prev)),
        "sma_20": full_window(F.avg, "close", 20, order),
        "sma_50": full_window(F.avg, "close", LONGEST_WINDOW, order),
        "__sd20": full_window(F.stddev_samp, "close", 20, order),
        "__ll": full_window(F.min, "low", 14, order),
        "__hh": full_window(F.max, "high", 14, order),
    })
    df = df.withColumns({
        "bb_mid": F.col("sma_20"),
        "bb_upper": F.col("sma_20") + F.lit(2.0) * F.col("__sd20"),
        "bb_lower": F.col("sma_20") - F.lit(2.0) * F.col("__sd20"),
        "stoch_k": F.lit(100.0) * F.try_divide(F.col("close") - F.col("__ll"), F.col("__hh") - F.col("__ll")),
        "volatility_20": full_window(F.stddev_samp, "daily_return", 20, order) * F.lit(math.sqrt(TRADING_DAYS)),
    })
    df = df.withColumn("stoch_d", full_window(F.avg, "stoch_k", 3, order))
    close = F.col("close")
    d = 1.0 - 1.0 / 14
    # every independent exponential mean in one pass
    df = scan.decayed_sums(df, {
        "ema_20": resumed(scan.recursive_terms(close, 2.0 / 21, "__i"), "ema_20"),
        "fast_mean": resumed(scan.recursive_terms(close, 2.0 / 13, "__i"), "fast_mean"),
        "slow_mean": resumed(scan.recursive_terms(close, 2.0 / 27, "__i"), "slow_mean"),
        "gain_sum": resumed((F.col("__gain"), d), "gain_sum"),
        "loss_sum": resumed((F.col("__loss"), d), "loss_sum"),
        "range_sum": resumed((F.col("true_range"), d), "range_sum"),
    }, index="__n", keep_blocks=True)
    df = df.withColumn("macd", F.col("fast_mean") - F.col("slow_mean"))
    df = scan.decayed_sums(df, {"macd_signal": resumed(scan.recursive_terms(F.col("macd"), 2.0 / 10, "__i"), "macd_signal")},
                           index="__n")
    ratio = F.try_divide(F.col("gain_sum"), F.when(F.col("loss_sum") > 0, F.col("loss_sum")))
    df = df.withColumns({
        "macd_hist": F.col("macd") - F.col("macd_signal"),
        "rsi_14": F.when(F.col("__i") >= 14, F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + ratio)),
        "atr_14": F.when(F.col("__i") >= 13, F.col("range_sum") * scan.adjusted_norm(1.0 / 14, "__i")),
        "position": F.col("__i"),
    })
    return df.select(*values, *INDICATOR_COLUMNS, *(STATE_COLUMNS if resumable else ()))
