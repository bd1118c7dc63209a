"""Risk jobs: per-symbol return statistics, benchmark pairing, beta, ranking, correlation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.operators import correlation
from candela.operators import risk as rk
from candela.operators.indicators import drawdown_series
from candela.operators.resample import weekly_bars
from candela.session import shuffle_tasks, table_path
from candela.sources.bars import clean_daily_bars, read_clean_bars
from candela.sources.store import commit
from candela.sources.tables import read_table


def _returns(spark: SparkSession, root: str) -> DataFrame:
    return rk.returns(read_clean_bars(spark, root))


def historical_var(spark: SparkSession, root: str, confidence: float = rk.CONFIDENCE) -> DataFrame:
    r = F.col("daily_return")
    return _returns(spark, root).groupBy("symbol").agg(rk.historical_var_expr(r, confidence).alias("historical_var"))


def approx_historical_var(spark: SparkSession, root: str, confidence: float = rk.CONFIDENCE,
                          accuracy: int = 10_000) -> DataFrame:
    """Sketch-based VaR: memory per group is fixed however long the history is."""
    r = F.col("daily_return")
    return (_returns(spark, root).filter(r.isNotNull()).groupBy("symbol")
            .agg(F.count("*").alias("n_returns"), rk.approx_var_expr(r, confidence, accuracy).alias("approx_var")))


def parametric_var(spark: SparkSession, root: str, confidence: float = rk.CONFIDENCE) -> DataFrame:
    r = F.col("daily_return")
    return _returns(spark, root).groupBy("symbol").agg(rk.parametric_var_expr(r, confidence).alias("parametric_var"))


def sharpe_ratio(spark: SparkSession, root: str, rf: float = rk.RISK_FREE) -> DataFrame:
    return _returns(spark, root).groupBy("symbol").agg(rk.sharpe_expr(F.col("daily_return"), rf).alias("sharpe_ratio"))


def sortino_ratio(spark: SparkSession, root: str, rf: float = rk.RISK_FREE) -> DataFrame:
    return _returns(spark, root).groupBy("symbol").agg(rk.sortino_expr(F.col("daily_return"), rf).alias("sortino_ratio"))


def annualized_volatility(spark: SparkSession, root: str) -> DataFrame:
    return (_returns(spark, root).groupBy("symbol")
            .agg(rk.volatility_expr(F.col("daily_return")).alias("annualized_volatility")))


def max_drawdown(spark: SparkSession, root: str) -> DataFrame:
    return (drawdown_series(read_clean_bars(spark, root)).groupBy("symbol")
            .agg(F.min("drawdown").alias("max_drawdown")))


def benchmark_returns(spark: SparkSession, root: str, benchmark: str = rk.BENCHMARK) -> DataFrame:
    return rk.benchmark_pairs(_returns(spark, root), benchmark)


def beta(spark: SparkSession, root: str, benchmark: str = rk.BENCHMARK) -> DataFrame:
    return rk.beta(_returns(spark, root), benchmark).select("symbol", "n_pairs", "beta")


def risk_summary(spark: SparkSession, root: str, benchmark: str = rk.BENCHMARK, out: str | None = None) -> DataFrame:
    """The per-symbol risk table, as the new version of the one at ``out`` (default: under the work dir)."""
    df = rk.risk_summary(read_clean_bars(spark, root), benchmark).select(
        "symbol", "annualized_volatility", "sharpe_ratio", "sortino_ratio", "max_drawdown",
        "historical_var", "parametric_var", "beta")
    out = out or table_path(spark, "risk_summary", root)
    return commit(spark, df, out)


def risk_ranking(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Top ``k`` Sharpe ratios (ties by symbol) with drawdown and volatility."""
    stats = (drawdown_series(_returns(spark, root)).groupBy("symbol").agg(
        rk.sharpe_expr(F.col("daily_return")).alias("sharpe_ratio"),
        F.min("drawdown").alias("max_drawdown"),
        rk.volatility_expr(F.col("daily_return")).alias("annualized_volatility"))
        .filter(F.col("sharpe_ratio").isNotNull()))
    top = stats.orderBy(F.col("sharpe_ratio").desc(), F.col("symbol")).limit(k)
    # at most k rows remain, so one ordered window over them is cheap
    w = Window.orderBy(F.col("sharpe_ratio").desc(), F.col("symbol"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "symbol", "sharpe_ratio",
                      "max_drawdown", "annualized_volatility")


def core_symbols(spark: SparkSession, root: str) -> list[str]:
    """The catalogue's core futures (ordinals 1 to 13) and indices (101 to 105)."""
    core = F.col("ordinal").between(1, 13) | F.col("ordinal").between(101, 105)
    return [r.symbol for r in read_table(spark, root, "instruments").filter(core).select("symbol").distinct().collect()]


def cross_asset_correlation(spark: SparkSession, root: str, symbols: list[str] | None = None) -> DataFrame:
    """Correlation of every ordered pair of ``symbols`` (default: the core futures and indices)."""
    chosen_symbols = core_symbols(spark, root) if symbols is None else list(symbols)
    raw = read_table(spark, root, "daily_bars").filter(F.col("symbol").isin(chosen_symbols))
    rets = rk.returns(clean_daily_bars(raw))
    chosen = rets.select("symbol").distinct()
    return correlation.pairwise_correlation(rets, chosen)


def first_instruments(spark: SparkSession, root: str, asset_class: str, n: int) -> DataFrame:
    """The first ``n`` instruments of a class by ordinal, with their ``position``."""
    inst = read_table(spark, root, "instruments")
    top = (inst.filter(F.col("asset_class") == F.lit(asset_class))
           .orderBy("ordinal", "symbol").limit(n))
    w = Window.orderBy("ordinal", "symbol")
    return top.select("symbol", "label", "ordinal", F.row_number().over(w).cast("int").alias("position"))


def bars_of(spark: SparkSession, root: str, picked: DataFrame) -> DataFrame:
    """Clean bars of the few ``picked`` symbols; all others go before anything is shuffled."""
    raw = read_table(spark, root, "daily_bars")
    return clean_daily_bars(raw.join(F.broadcast(picked.select("symbol")), "symbol", "leftsemi"))


def instrument_universe(spark: SparkSession, root: str, asset_class: str = "future", n: int = 8) -> DataFrame:
    """The first ``n`` instruments of a class by ordinal, less those without clean bars."""
    picked = first_instruments(spark, root, asset_class, n)
    counts = bars_of(spark, root, picked).groupBy("symbol").agg(F.count("*").alias("n_bars"))
    return picked.join(counts, "symbol").select("symbol", "label", "ordinal", "position", "n_bars")


def correlation_report(spark: SparkSession, root: str, as_of: str = "2024-12-31", months: int = 12,
                       asset_class: str = "future", n: int = 8) -> DataFrame:
    """Correlation matrix of the catalogue's first ``n`` futures over the trailing year.

    The period filter is applied before the returns, so each window starts
    fresh (its first bar has no return), and reaches the parquet scan.
    """
    as_of_d = F.to_date(F.lit(as_of))
    picked = first_instruments(spark, root, asset_class, n)
    rets = rk.returns(bars_of(spark, root, picked).filter(
        (F.col("date") > F.add_months(as_of_d, -months)) & (F.col("date") <= as_of_d)))
    corr = correlation.pairwise_correlation(rets, rets.select("symbol"))
    labels = picked.select("symbol", "label")
    return (corr.join(F.broadcast(labels.withColumnRenamed("symbol", "symbol_a").withColumnRenamed("label", "label_a")),
                      "symbol_a")
            .join(F.broadcast(labels.withColumnRenamed("symbol", "symbol_b").withColumnRenamed("label", "label_b")),
                  "symbol_b")
            .select("symbol_a", "label_a", "symbol_b", "label_b", "n_obs", "corr"))


def rolling_beta(spark: SparkSession, root: str, n: int = 60, benchmark: str = rk.BENCHMARK) -> DataFrame:
    """Beta over each symbol's last ``n`` returns that pair with the benchmark's; NULL until there are ``n``."""
    last = Window.partitionBy("symbol").orderBy("date").rowsBetween(1 - n, 0)
    asset, bench = F.col("asset_return"), F.col("benchmark_return")
    value = rk.beta_expr(asset, bench, over=last)
    return (rk.benchmark_pairs(_returns(spark, root), benchmark)
            .select("symbol", "date", F.when(F.count("*").over(last) == n, value).alias(f"beta_{n}")))


def weekly_risk_summary(spark: SparkSession, root: str, benchmark: str = rk.BENCHMARK) -> DataFrame:
    """The risk table from weekly closes and returns, with the benchmark's weeks for beta."""
    weeks = weekly_bars(read_clean_bars(spark, root)).withColumnRenamed("week", "date")
    counted = weeks.groupBy("symbol").agg(F.count("*").alias("n_weeks"))
    return counted.join(rk.risk_summary(weeks, benchmark), "symbol")


def var_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Whether both value-at-risk figures hold: the share of returns below the one of the year before."""
    # each return takes the quantile of the year before it: much work for few bytes
    return rk.var_breaches(_returns(spark, root).repartition(shuffle_tasks(spark), "symbol"))


def hedge_ratios(spark: SparkSession, root: str) -> DataFrame:
    """The futures that best hedge each symbol, ranked by the share of variance that they remove."""
    futures = read_table(spark, root, "instruments").filter(F.col("asset_class") == "future")
    return rk.hedge_ratios(_returns(spark, root), futures)
