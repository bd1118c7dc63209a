"""Screening flags derived from the indicator columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OVERBOUGHT = 70.0
OVERSOLD = 30.0


def signal_flags(indicators: DataFrame, overbought: float = OVERBOUGHT, oversold: float = OVERSOLD) -> DataFrame:
    """Up bar, non-negative MACD histogram and RSI zone (strict bounds; NULL RSI, NULL zone)."""
    rsi = F.col("rsi_14")
    zone = (F.when(rsi.isNull(), F.lit(None).cast("string"))
            .when(rsi > overbought, F.lit("overbought"))
            .when(rsi < oversold, F.lit("oversold"))
            .otherwise(F.lit("neutral")))
    return indicators.withColumns({
        "up_bar": F.col("close") >= F.col("open"),
        "momentum_up": F.col("macd_hist") >= 0,
        "rsi_zone": zone,
    })


def signal_screen(flags: DataFrame, order: str = "date") -> DataFrame:
    """Symbols whose newest bar is overbought or oversold."""
    last = F.max_by(F.struct(F.col(order).alias("date"), "close", "rsi_14", "rsi_zone", "momentum_up"),
                    F.col(order))
    return (flags.groupBy("symbol").agg(last.alias("s")).select("symbol", "s.*")
            .filter(F.col("rsi_zone").isin("overbought", "oversold")))
