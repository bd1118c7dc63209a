"""Jobs over clean daily bars: returns, indicators, snapshots, screens, rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import indicators as ind
from candela.operators import resample, signals, snapshots
from candela.session import table_path
from candela.sources.bars import read_clean_bars
from candela.sources.store import commit
from candela.sources.tables import read_table

INDICATOR_TABLE_COLUMNS = ("symbol", "date", "open", "high", "low", "close", "volume") + ind.INDICATOR_COLUMNS


def daily_return(spark: SparkSession, root: str) -> DataFrame:
    bars = read_clean_bars(spark, root)
    return ind.daily_return(bars).select("symbol", "date", "close", "daily_return")


def sma(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return ind.sma(read_clean_bars(spark, root), n).select("symbol", "date", "sma")


def ema(spark: SparkSession, root: str, span: int = 20) -> DataFrame:
    return ind.ema(read_clean_bars(spark, root), span).select("symbol", "date", "ema")


def rsi(spark: SparkSession, root: str, n: int = 14) -> DataFrame:
    return ind.rsi(read_clean_bars(spark, root), n).select("symbol", "date", "rsi")


def macd(spark: SparkSession, root: str, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    return (ind.macd(read_clean_bars(spark, root), fast, slow, signal)
            .select("symbol", "date", "macd", "macd_signal", "macd_hist"))


def bollinger_bands(spark: SparkSession, root: str, n: int = 20, k: float = 2.0) -> DataFrame:
    return (ind.bollinger_bands(read_clean_bars(spark, root), n, k)
            .select("symbol", "date", "bb_upper", "bb_mid", "bb_lower"))


def atr(spark: SparkSession, root: str, n: int = 14) -> DataFrame:
    return ind.atr(read_clean_bars(spark, root), n).select("symbol", "date", "true_range", "atr")


def stochastic_oscillator(spark: SparkSession, root: str, k: int = 14, d: int = 3) -> DataFrame:
    return ind.stochastic_oscillator(read_clean_bars(spark, root), k, d).select("symbol", "date", "stoch_k", "stoch_d")


def rolling_volatility(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return ind.rolling_volatility(read_clean_bars(spark, root), n).select("symbol", "date", "volatility_20")


def drawdown_series(spark: SparkSession, root: str) -> DataFrame:
    return ind.drawdown_series(read_clean_bars(spark, root)).select("symbol", "date", "growth", "drawdown")


def indicator_frame(spark: SparkSession, root: str) -> DataFrame:
    """Clean bars with the fifteen standard indicators."""
    return ind.add_all_indicators(read_clean_bars(spark, root)).select(*INDICATOR_TABLE_COLUMNS)


def all_indicators(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The indicator table, committed to ``out`` (default: its table under the work dir) and read back.

    Sorting within files keeps each symbol contiguous, so parquet row-group
    statistics let a per-symbol read skip the rest of the table.
    """
    out = out or table_path(spark, "all_indicators", root)
    return commit(spark, indicator_frame(spark, root), out, sort_by=["symbol", "date"])


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.latest_snapshot(indicator_frame(spark, root))


def high_low_52w(spark: SparkSession, root: str, n: int = 252) -> DataFrame:
    return snapshots.high_low(read_clean_bars(spark, root), n).select("symbol", "n_bars", "high_52w", "low_52w")


def recent_bars(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return (snapshots.last_n_bars(read_clean_bars(spark, root), n)
            .select("symbol", F.col("recency").cast("int").alias("recency"), "date", "open", "high", "low",
                    "close", "volume"))


def signal_flags(spark: SparkSession, root: str) -> DataFrame:
    return (signals.signal_flags(indicator_frame(spark, root))
            .select("symbol", "date", "up_bar", "momentum_up", "rsi_14", "rsi_zone"))


def signal_screen(spark: SparkSession, root: str) -> DataFrame:
    flags = signals.signal_flags(indicator_frame(spark, root))
    return signals.signal_screen(flags).select("symbol", "date", "close", "rsi_14", "rsi_zone", "momentum_up")


def symbol_dashboard_frame(spark: SparkSession, root: str) -> DataFrame:
    bars = read_clean_bars(spark, root)
    snap = snapshots.latest_snapshot(ind.add_all_indicators(bars))
    rng = snapshots.high_low(bars, 252)
    inst = read_table(spark, root, "instruments").select("symbol", "label", "asset_class")
    return (snap.join(rng, "symbol").join(inst, "symbol", "left")
            .select("symbol", "label", "asset_class", "date", "last_close", "change", "change_pct",
                    "volatility_20", "rsi_14", "high_52w", "low_52w"))


def symbol_dashboard(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Header figures per symbol; the new version of the table at ``out`` (default: under the work dir)."""
    df = symbol_dashboard_frame(spark, root)
    out = out or table_path(spark, "symbol_dashboard", root)
    return commit(spark, df, out)


def weekly_bars(spark: SparkSession, root: str) -> DataFrame:
    return resample.weekly_bars(read_clean_bars(spark, root)).select(
        "symbol", "week", "open", "high", "low", "close", "volume", "bars")


def weekly_indicators(spark: SparkSession, root: str) -> DataFrame:
    weeks = resample.weekly_bars(read_clean_bars(spark, root))
    return (ind.add_all_indicators(weeks, order="week")
            .select("symbol", "week", "close", *ind.INDICATOR_COLUMNS))


def return_histogram(spark: SparkSession, root: str, bins: int = 60) -> DataFrame:
    """Per-symbol histogram of percent returns in ``bins`` equal-width bins, empty bins included."""
    from pyspark.sql import Window

    r = ind.daily_return(read_clean_bars(spark, root)).filter(F.col("daily_return").isNotNull())
    x = F.lit(100.0) * F.col("daily_return")
    whole = Window.partitionBy("symbol")
    df = r.withColumn("x", x).withColumns({"lo": F.min("x").over(whole), "hi": F.max("x").over(whole)})
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("x") - F.col("lo")) / width) + 1, F.lit(bins)))
    counts = (df.withColumn("bin", b.cast("int"))
              .groupBy("symbol", "bin").agg(F.count("*").alias("n"), F.first("lo").alias("lo"),
                                            F.first("hi").alias("hi")))
    per_symbol = counts.groupBy("symbol").agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("m"),
        F.first("lo").alias("lo"), F.first("hi").alias("hi"))
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    return (per_symbol.select("symbol", "lo", "hi", "m", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
            .select("symbol", "bin",
                    (F.col("lo") + (F.col("bin") - 1) * w).alias("bin_low"),
                    (F.col("lo") + F.col("bin") * w).alias("bin_high"),
                    F.coalesce(F.try_element_at("m", F.col("bin")), F.lit(0)).cast("long").alias("count")))
