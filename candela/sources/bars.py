"""Clean daily bars from vendor downloads.

A vendor re-downloads recent bars, so one ``(symbol, date)`` can arrive many
times; the latest ``fetched_at`` is the truth. Exact repeats collapse into one.

The dedup is a partial (map-side) aggregate on ``(symbol, date)``: repeated
downloads of a bar collapse inside each scan task before anything is
shuffled, however many copies one bar has. Series operators then shuffle the
deduplicated bars, at most one per symbol and date, by ``symbol`` once; that
serves every later ``Window.partitionBy("symbol")`` and ``groupBy("symbol")``.
One symbol's daily history is bounded by the calendar (about 250 bars a
year), so a symbol never outgrows a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.sources.tables import read_table

PRICES = ("open", "high", "low", "close")
OHLCV = PRICES + ("volume",)
BAR_VALUES = ("open", "high", "low", "close", "adj_close", "volume")


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL: NaN sorts above every number and must not reach the analytics."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def latest_downloads(raw: DataFrame, values=BAR_VALUES, keep_fetched_at: bool = True) -> DataFrame:
    """One row per ``(symbol, date)``: the values of the latest download.

    NaN values are turned into NULL. Rows equal in symbol, date and download
    time are copies, so each value may be picked by itself; unlike picking a
    struct of them, that is a hash aggregate, which sorts nothing.
    """
    latest = [F.max_by(nan_to_null(v), "fetched_at").alias(v) for v in values]
    if keep_fetched_at:
        latest.append(F.max("fetched_at").alias("fetched_at"))
    return raw.groupBy("symbol", "date").agg(*latest)


def clean_daily_bars(raw: DataFrame, require=OHLCV, keep=("open", "high", "low", "close", "volume")) -> DataFrame:
    """Latest download per bar, dropped when any column in ``require`` is NULL there.

    An older download never stands in for an incomplete latest one.
    """
    # only the needed values are picked, so the scan reads no other column
    values = tuple(dict.fromkeys([*require, *keep]))
    latest = latest_downloads(raw, values=values, keep_fetched_at=False)
    return latest.dropna(subset=list(require)).select("symbol", "date", *keep)


def read_clean_bars(spark: SparkSession, root: str, keep=("open", "high", "low", "close", "volume")) -> DataFrame:
    """Clean OHLCV bars (all five values present in the latest download)."""
    return clean_daily_bars(read_table(spark, root, "daily_bars"), keep=keep)


def by_symbol(order: str = "date") -> Window:
    """The per-symbol time order every series operator uses."""
    return Window.partitionBy("symbol").orderBy(order)


def with_bar_seq(bars: DataFrame, name: str = "seq", order: str = "date") -> DataFrame:
    """Position of each bar in its symbol's date order, from 1."""
    return bars.withColumn(name, F.row_number().over(by_symbol(order)).cast("long"))
