"""Per-symbol risk statistics over daily returns.

All statistics skip NULL returns and are fractions. Every aggregate runs on
the ``symbol`` hash partitioning the bars already carry, so the only shuffle
is the one that cleaned the bars; the benchmark side is one row per date and
is broadcast.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from candela.functions.normal import norm_ppf
from candela.operators.indicators import TRADING_DAYS, drawdown_series, simple_return
from candela.session import shuffle_tasks

RISK_FREE = 0.06
CONFIDENCE = 0.95
BENCHMARK = "^BRDX"
SERIES = 512              # series in a block of pairs
NARROW = 1e-6             # a variance below this share of the mean square is computed anew
PAIRS = pa.schema([("symbol", pa.string()), ("hedge", pa.string()), ("n_obs", pa.int64()), ("hedge_ratio", pa.float64()),
                   ("variance_removed", pa.float64())])
ROUNDING = 1e-12          # a return this close to a bound has not passed it


def returns(bars: DataFrame, order: str = "date", name: str = "daily_return") -> DataFrame:
    """Bars with their simple return on each symbol's own calendar."""
    return bars.withColumn(name, simple_return("close", order))


def historical_var_expr(r: Column, confidence: float = CONFIDENCE) -> Column:
    """Minus the linearly interpolated (1-c) quantile; exact, not approximate."""
    return -F.percentile(r, 1.0 - confidence)


def approx_var_expr(r: Column, confidence: float = CONFIDENCE, accuracy: int = 10_000) -> Column:
    """Minus a sample whose rank is within n/accuracy of the (1-c) quantile.

    Uses a fixed-size quantile sketch per group, for histories too long to
    hold one group's values in memory.
    """
    return -F.percentile_approx(r, 1.0 - confidence, accuracy)


def parametric_var_expr(r: Column, confidence: float = CONFIDENCE) -> Column:
    z = norm_ppf(1.0 - confidence)
    return -(F.avg(r) + F.lit(z) * F.stddev_samp(r))


def sharpe_expr(r: Column, rf: float = RISK_FREE, periods: int = TRADING_DAYS) -> Column:
    excess = F.lit(math.sqrt(periods)) * (F.avg(r) - F.lit(rf / periods))
    return F.try_divide(excess, F.stddev_samp(r))


def sortino_expr(r: Column, rf: float = RISK_FREE, periods: int = TRADING_DAYS) -> Column:
    """Sharpe's numerator over the sample sd of the strictly negative returns."""
    excess = F.lit(math.sqrt(periods)) * (F.avg(r) - F.lit(rf / periods))
    return F.try_divide(excess, F.stddev_samp(F.when(r < 0, r)))


def volatility_expr(r: Column, periods: int = TRADING_DAYS) -> Column:
    return F.stddev_samp(r) * F.lit(math.sqrt(periods))


def beta_expr(asset: Column, bench: Column, over: WindowSpec | None = None) -> Column:
    """Sample covariance over population benchmark variance (n/(n-1) times the OLS slope), of a group or a window."""
    parts = F.covar_samp(asset, bench), F.var_pop(bench)
    return F.try_divide(*(parts if over is None else (p.over(over) for p in parts)))


def benchmark_series(bars_with_returns: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """``(date, benchmark_return)`` of the benchmark symbol, non-NULL returns only.

    One row per date (bars are unique on ``(symbol, date)``), so its size is
    bounded by the calendar, not by the data: safe to broadcast.
    """
    return (bars_with_returns.filter(F.col("symbol") == F.lit(benchmark))
            .filter(F.col("daily_return").isNotNull())
            .select("date", F.col("daily_return").alias("benchmark_return")))


def benchmark_pairs(bars_with_returns: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Each symbol's non-NULL return paired with the benchmark's on the same date."""
    bench = benchmark_series(bars_with_returns, benchmark)
    asset = (bars_with_returns.filter(F.col("daily_return").isNotNull())
             .select("symbol", "date", F.col("daily_return").alias("asset_return")))
    return asset.join(F.broadcast(bench), "date", "inner").select(
        "symbol", "date", "asset_return", "benchmark_return")


def beta(bars_with_returns: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """``(symbol, n_pairs, beta)`` for every symbol with bars."""
    bench = benchmark_series(bars_with_returns, benchmark)
    joined = bars_with_returns.join(F.broadcast(bench), "date", "left")
    paired = F.col("daily_return").isNotNull() & F.col("benchmark_return").isNotNull()
    a = F.when(paired, F.col("daily_return"))
    b = F.when(paired, F.col("benchmark_return"))
    return joined.groupBy("symbol").agg(
        F.count(a).alias("n_pairs"), beta_expr(a, b).alias("beta"))


def risk_summary(bars: DataFrame, benchmark: str | None = BENCHMARK, rf: float = RISK_FREE,
                 confidence: float = CONFIDENCE, periods: int = TRADING_DAYS, order: str = "date") -> DataFrame:
    """One row per symbol: volatility, Sharpe, Sortino, max drawdown, both VaRs and beta.

    One window pass, one left broadcast join to the benchmark, one aggregate.
    Beta alone is restricted to dates both series have a return on.
    """
    df = drawdown_series(returns(bars, order), order)
    r = F.col("daily_return")
    aggs = [
        volatility_expr(r, periods).alias("annualized_volatility"),
        sharpe_expr(r, rf, periods).alias("sharpe_ratio"),
        sortino_expr(r, rf, periods).alias("sortino_ratio"),
        F.min("drawdown").alias("max_drawdown"),
        historical_var_expr(r, confidence).alias("historical_var"),
        parametric_var_expr(r, confidence).alias("parametric_var"),
    ]
    if benchmark is None:
        return df.groupBy("symbol").agg(*aggs, F.lit(None).cast("double").alias("beta"))
    bench = benchmark_series(df, benchmark)
    joined = df.join(F.broadcast(bench), "date", "left")
    paired = r.isNotNull() & F.col("benchmark_return").isNotNull()
    aggs.append(beta_expr(F.when(paired, r), F.when(paired, F.col("benchmark_return"))).alias("beta"))
    return joined.groupBy("symbol").agg(*aggs)


def var_breaches(returns: DataFrame, n: int = TRADING_DAYS, confidence: float = CONFIDENCE) -> DataFrame:
    """How often a return fell below the value at risk of the ``n`` returns before it, per symbol."""
    r = F.col("daily_return")
    before = Window.partitionBy("symbol").orderBy("date").rowsBetween(-n, -1)
    # the interpolated quantile of so few values is quicker to read from a sorted array than to aggregate
    place = (n - 1) * (1.0 - confidence)
    low, high = (F.try_element_at("past", F.lit(int(place) + i)) for i in (1, 2))
    tested = (returns.filter(r.isNotNull()).withColumns({
        "known": F.count(r).over(before),
        "past": F.sort_array(F.collect_list(r).over(before)),
        "parametric": F.avg(r).over(before) + F.lit(norm_ppf(1.0 - confidence)) * F.stddev_samp(r).over(before)})
        .filter(F.col("known") == n).withColumn("historical", low + (high - low) * F.lit(place - int(place))))
    kinds = ("historical", "parametric")
    found = tested.groupBy("symbol").agg(F.count("*").alias("n_tested"), *[
        F.count_if(r < F.col(kind) - ROUNDING).alias(f"{kind}_breaches") for kind in kinds])
    return found.select("symbol", "n_tested", *[c for kind in kinds for c in (
        F.col(f"{kind}_breaches"), (F.col(f"{kind}_breaches") / F.col("n_tested")).alias(f"{kind}_rate"))])


def _pair_sums(a: pa.Table, b: pa.Table) -> pa.Table:
    """``PAIRS`` of every series in ``a`` with every other one in ``b``, from products of their matrices."""
    if not a.num_rows or not b.num_rows:
        return PAIRS.empty_table()
    dates = np.unique(np.concatenate([t["dates"].combine_chunks().flatten().cast(pa.int32()).to_numpy() for t in (a, b)]))

    def matrices(t: pa.Table):
        """Returns less their series' median, 0 where there is none, and 1 where there is one."""
        lists = t["returns"].combine_chunks()
        sizes, values = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
        row = np.repeat(np.arange(len(sizes)), sizes)
        middle = np.array([np.median(x) for x in np.split(values, np.cumsum(sizes)[:-1])])
        x, known = np.zeros((2, len(sizes), len(dates)))
        at = row, np.searchsorted(dates, t["dates"].combine_chunks().flatten().cast(pa.int32()).to_numpy())
        x[at], known[at] = values - middle[row], 1.0
        return x, known

    (x, in_x), (y, in_y) = matrices(a), matrices(b)
    n = in_x @ in_y.T
    sum_x, sum_y, sq_x, sq_y = x @ in_y.T, in_x @ y.T, (x * x) @ in_y.T, in_x @ (y * y).T
    some = np.maximum(n, 1.0)
    var_x, var_y, both = sq_x - sum_x * sum_x / some, sq_y - sum_y * sum_y / some, x @ y.T - sum_x * sum_y / some
    names = [t["symbol"].to_numpy(zero_copy_only=False) for t in (a, b)]
    wanted = (n >= 2) & (names[0][:, None] != names[1][None, :])
    # where a side hardly moves around its mean, the sums have lost digits
    for i, j in zip(*np.nonzero(wanted & ((var_x <= NARROW * sq_x) | (var_y <= NARROW * sq_y)))):
        shared = (in_x[i] * in_y[j]) > 0
        p, q = x[i, shared], y[j, shared]
        p, q = (np.zeros(len(v)) if v.min() == v.max() else v - v.mean() for v in (p, q))
        var_x[i, j], var_y[i, j], both[i, j] = p @ p, q @ q, p @ q
    i, j = np.nonzero(wanted & (var_x > 0) & (var_y > 0))
    return pa.table([pa.array(names[0][i], pa.string()), pa.array(names[1][j], pa.string()), n[i, j].astype("int64"),
                     both[i, j] / var_y[i, j], np.minimum(1.0, both[i, j] / var_x[i, j] * (both[i, j] / var_y[i, j]))], schema=PAIRS)


def hedge_ratios(returns: DataFrame, hedges: DataFrame, least: int = 60) -> DataFrame:
    """Every symbol against every other one in ``hedges`` (``symbol``), over the dates on which both have a return.

    Pairs with fewer than ``least`` dates, or with a side that never moves, are
    left out. Series are dealt into blocks, and each block of symbols meets each
    block of hedges in one group, so that memory stays bounded and no pair's
    dates are ever joined row by row.
    """
    spark = returns.sparkSession
    series = returns.filter(F.col("daily_return").isNotNull() & F.col("symbol").isNotNull()).groupBy("symbol").agg(
        F.collect_list(F.struct("date", "daily_return")).alias("r")).filter(F.size("r") >= least).select(
        "symbol", F.col("r.date").alias("dates"), F.col("r.daily_return").alias("returns"))
    other = series.join(hedges.select("symbol").distinct(), "symbol", "left_semi").select(
        *[F.col(c).alias(c) for c in series.columns])      # new columns: both sides come from the same series
    blocks = [max(1, -(-n // SERIES)) for n in (returns.select("symbol").distinct().count(), hedges.count())]

    def dealt(side: DataFrame, own: int) -> DataFrame:
        mine, met = ("a", "b") if own == 0 else ("b", "a")
        return side.withColumns({
            mine: F.pmod(F.xxhash64("symbol"), F.lit(blocks[own])).cast("int"),
            met: F.explode(F.sequence(F.lit(0), F.lit(blocks[1 - own] - 1)))}).repartition(shuffle_tasks(spark), "a", "b").groupBy("a", "b")

    pairs = dealt(series, 0).cogroup(dealt(other, 1)).applyInArrow(
        _pair_sums, "symbol string, hedge string, n_obs bigint, hedge_ratio double, variance_removed double")
    best = Window.partitionBy("symbol").orderBy(F.desc("variance_removed"), "hedge")
    return pairs.filter(F.col("n_obs") >= least).withColumn("rank", F.row_number().over(best))
