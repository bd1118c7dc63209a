"""Multi-ticker vendor exports (one row per request and date, one array element per ticker)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIELDS = ("open", "high", "low", "close", "volume")


def normalize_wide_bars(wide: DataFrame) -> DataFrame:
    """Long bars, one per ``(symbol, date)``.

    ``arrays_zip`` pairs element i of every array with ``tickers[i]``; the
    explode runs inside the scan's task. Element sets with any NULL are
    dropped. Repeats across rows or requests agree, so any one of them is
    the bar; the dedup is a partial aggregate on ``(symbol, date)``.
    """
    zipped = F.arrays_zip(F.col("tickers").alias("symbol"), *[F.col(f).alias(f) for f in FIELDS])
    long = wide.select("date", F.inline(zipped))
    complete = long.dropna(subset=list(FIELDS)).filter(F.col("symbol").isNotNull())
    return (complete.groupBy("symbol", "date")
            .agg(*[F.first(f).alias(f) for f in FIELDS])
            .select("symbol", "date", *FIELDS))
