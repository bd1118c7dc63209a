"""The whole analysis over other series than the vendor's own bars: uploads, adjusted prices, asset classes.

Each job writes its daily series as a table of committed versions and sums it
up from there, so the indicators are computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.operators import risk as rk
from candela.operators import signals
from candela.operators.indicators import INDICATOR_COLUMNS, add_all_indicators
from candela.plans.ingest import adjust_prices, load_ohlcv_csv
from candela.plans.series import indicator_frame
from candela.session import run_folder, table_path
from candela.sources.bars import OHLCV, by_symbol, read_clean_bars
from candela.sources.store import commit
from candela.sources.tables import read_table

RISK_COLUMNS = ("annualized_volatility", "sharpe_ratio", "sortino_ratio", "max_drawdown", "historical_var",
                "parametric_var")


def summarize(indicators: DataFrame, benchmark: str | None, order: str = "date") -> DataFrame:
    """Per symbol: its number of bars, the values and indicators of its last bar, and its risk figures."""
    last = F.struct(F.col("date").alias("last_date"), F.col("close").alias("last_close"), *INDICATOR_COLUMNS)
    latest = (indicators.groupBy("symbol").agg(F.count("*").alias("n_bars"), F.max_by(last, order).alias("bar"))
              .select("symbol", "n_bars", "bar.*"))
    return latest.join(rk.risk_summary(indicators, benchmark, order=order), "symbol")


def adjusted_analysis(spark: SparkSession, root: str, benchmark: str = rk.BENCHMARK,
                      out: str | None = None) -> DataFrame:
    """Latest indicators and risk on split- and dividend-adjusted prices.

    Bars without an adjustment factor are left out. The indicators of every
    adjusted bar go to the table at ``out`` (default: under the work dir).
    """
    bars = adjust_prices(spark, root).dropna(subset=["factor"]).select("symbol", "date", *OHLCV)
    stored = commit(spark, add_all_indicators(bars), out or table_path(spark, "adjusted_indicators", root))
    return summarize(stored, benchmark).select(
        "symbol", "n_bars", "last_date", "last_close", *INDICATOR_COLUMNS, *RISK_COLUMNS, "beta")


def upload_analysis(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Latest indicators and risk of every uploaded series, one per file and symbol.

    Bars run by date, then by line; those without a date come last. Besides
    the tables of ``load_ohlcv_csv``, ``out`` (a fresh folder by default)
    gets the indicators of every uploaded bar.
    """
    out = out or run_folder(spark, "upload_analysis")
    in_order = Window.partitionBy("file_name", "symbol").orderBy(F.col("date").asc_nulls_last(), "line_no")
    bars = (load_ohlcv_csv(spark, root, out)
            .select("file_name", "line_no", "symbol", "date", *OHLCV, F.row_number().over(in_order).alias("bar_no"))
            # the operators work per symbol; here a file and its symbol are one
            .withColumn("symbol", F.struct("file_name", "symbol")).drop("file_name"))
    stored = commit(spark, add_all_indicators(bars, order="bar_no"), f"{out}/indicators")
    return summarize(stored, benchmark=None, order="bar_no").select(
        "symbol.file_name", "symbol.symbol", "n_bars", "last_date", "last_close", *INDICATOR_COLUMNS, *RISK_COLUMNS)


def class_index(returns: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per asset class and date: the mean return of its symbols, how many had one, and the compounded level."""
    so_far = Window.partitionBy("asset_class").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return (returns.filter(F.col("daily_return").isNotNull())
            .join(instruments.select("symbol", "asset_class"), "symbol")
            .groupBy("asset_class", "date")
            .agg(F.count("*").alias("n_symbols"), F.avg("daily_return").alias("index_return"))
            .withColumn("level", F.product(F.lit(1.0) + F.col("index_return")).over(so_far)))


def sector_rollup(spark: SparkSession, root: str, benchmark: str = rk.BENCHMARK, out: str | None = None) -> DataFrame:
    """Risk of an equal-weighted index for each asset class.

    The daily index goes to the table at ``out`` (default: under the work dir).
    Symbols missing from the catalogue belong to no class.
    """
    returns = rk.returns(read_clean_bars(spark, root, keep=("close",)))
    instruments = read_table(spark, root, "instruments")
    index = commit(spark, class_index(returns, instruments), out or table_path(spark, "class_index", root))
    so_far = Window.partitionBy("asset_class").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    peak = F.greatest(F.lit(1.0), F.max("level").over(so_far))
    r, b = F.col("index_return"), F.col("benchmark_return")
    figures = (index.withColumn("drawdown", F.col("level") / peak - 1)
               .join(F.broadcast(rk.benchmark_series(returns, benchmark)), "date", "left")
               .groupBy("asset_class").agg(
                   F.count("*").alias("n_days"), F.max("date").alias("last_date"),
                   F.max_by("level", "date").alias("last_level"),
                   rk.volatility_expr(r).alias("annualized_volatility"), rk.sharpe_expr(r).alias("sharpe_ratio"),
                   rk.sortino_expr(r).alias("sortino_ratio"), F.min("drawdown").alias("max_drawdown"),
                   rk.historical_var_expr(r).alias("historical_var"),
                   rk.parametric_var_expr(r).alias("parametric_var"),
                   rk.beta_expr(F.when(b.isNotNull(), r), b).alias("beta")))
    members = (returns.groupBy("symbol").agg(F.count("daily_return").alias("n")).filter(F.col("n") > 0)
               .join(instruments, "symbol").groupBy("asset_class").agg(F.count("*").alias("n_symbols")))
    return figures.join(members, "asset_class").select(
        "asset_class", "n_symbols", "n_days", "last_date", "last_level", *RISK_COLUMNS, "beta")


def signal_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """What the next bar's return was after each state of each screening signal, and after all bars.

    Bars are added up per symbol first, so only a few rows of each symbol are shuffled again.
    """
    next_return = F.try_divide(F.lead("close").over(by_symbol()), F.col("close")) - 1
    flags = (signals.signal_flags(indicator_frame(spark, root)).withColumn("next_return", next_return)
             .filter(F.col("next_return").isNotNull()))
    states = F.create_map(
        F.lit("all"), F.lit("all"), F.lit("up_bar"), F.col("up_bar").cast("string"),
        F.lit("momentum_up"), F.col("momentum_up").cast("string"), F.lit("rsi_zone"), F.col("rsi_zone"))
    per_symbol = (flags.groupBy("symbol", "up_bar", "momentum_up", "rsi_zone")
                  .agg(F.count("*").alias("n"), F.sum("next_return").alias("total"),
                       F.count_if(F.col("next_return") > 0).alias("up"))
                  .select("symbol", "n", "total", "up", F.explode(states).alias("signal", "state"))
                  .filter(F.col("state").isNotNull())
                  .groupBy("symbol", "signal", "state")
                  .agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("up").alias("up")))
    return per_symbol.groupBy("signal", "state").agg(
        F.sum("n").alias("n_bars"), F.count("*").alias("n_symbols"),
        (F.sum("total") / F.sum("n")).alias("mean_next_return"), (F.sum("up") / F.sum("n")).alias("share_up"))
