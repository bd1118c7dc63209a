"""Latest-bar summaries per symbol: header figures, 52-week range, recent bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_snapshot(indicators: DataFrame, order: str = "date") -> DataFrame:
    """Last close, change on the previous close, last volatility_20 and rsi_14.

    A one-bar symbol compares with itself (change 0); a zero previous close
    gives a percent change of 0.
    """
    w = Window.partitionBy("symbol").orderBy(order)
    df = indicators.withColumn("prev_close", F.coalesce(F.lag("close").over(w), F.col("close")))
    last = F.max_by(F.struct(F.col(order).alias("date"), F.col("close").alias("last_close"), "prev_close",
                             "volatility_20", "rsi_14"), F.col(order))
    return (df.groupBy("symbol").agg(last.alias("s")).select("symbol", "s.*")
            .withColumn("change", F.col("last_close") - F.col("prev_close"))
            .withColumn("change_pct", F.coalesce(
                F.lit(100.0) * F.try_divide(F.col("change"), F.col("prev_close")), F.lit(0.0)))
            .select("symbol", "date", "last_close", "prev_close", "change", "change_pct",
                    "volatility_20", "rsi_14"))


def last_n_bars(bars: DataFrame, n: int, order: str = "date", name: str = "recency") -> DataFrame:
    """The newest ``n`` bars of each symbol, ``recency`` 1 for the newest.

    The ``row_number() <= n`` filter is planned as a per-partition group
    limit, so at most ``n`` rows per symbol leave the sort.
    """
    w = Window.partitionBy("symbol").orderBy(F.col(order).desc())
    return bars.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= n)


def high_low(bars: DataFrame, n: int = 252, order: str = "date") -> DataFrame:
    """Highest and lowest close of the last ``n`` bars (all bars when fewer)."""
    return (last_n_bars(bars, n, order, "__r").groupBy("symbol")
            .agg(F.count("*").alias("n_bars"), F.max("close").alias("high_52w"),
                 F.min("close").alias("low_52w")))
