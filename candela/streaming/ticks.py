"""Daily bars and live quotes maintained from the trade tick feed.

The feed is read as a stream. A watermark of three days on the trade time
``ts`` lets ticks that arrive up to three days late still land on their
trade date, and bounds the state: deduplication by ``tick_id`` (copies can
arrive in different batches) and the per ``(symbol, day)`` aggregate keep
a key only until the watermark passes it. Every trigger emits the days it
changed, with their complete figures from the state store, and the sinks
add those rows, so the table equals the batch rollup once the feed is
read. The checkpoint holds offsets and state; a restart resumes from it
and a replayed batch adds the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.functions.calendar import utc_date
from candela.operators.resample import tick_bar_aggregates
from candela.session import run_folder
from candela.sources.schemas import TRADE_TICKS
from candela.sources.tables import read_table
from candela.streaming import sinks

LATENESS = "3 days"
BAR_COLUMNS = ("symbol", "date", "open", "high", "low", "close", "volume", "trades")
QUOTE_STATE = ("symbol", "date", "last_price", "day_high", "day_low", "volume", "prev_date", "previous_close")


def tick_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """The tick feed at ``path``: a folder that files land in, or a single parquet file."""
    reader = spark.readStream.schema(TRADE_TICKS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if any(ch in path for ch in "*?["):
        return reader.parquet(path)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory():
        return reader.parquet(path)
    # a file source watches folders: watch the file's folder for files of that name
    return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())


def daily_bar_updates(ticks: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Streaming daily OHLCV per ``(symbol, UTC day of ts)`` of distinct, priced ticks."""
    distinct = (ticks.select("tick_id", "symbol", "ts", "price", "qty")
                .withWatermark("ts", lateness)
                .dropDuplicatesWithinWatermark(["tick_id"]))
    days = (distinct.filter(F.col("price").isNotNull())
            .groupBy("symbol", F.window("ts", "1 day").alias("day"))
            .agg(*tick_bar_aggregates()))
    return days.select("symbol", utc_date(F.col("day.start")).alias("date"), *BAR_COLUMNS[2:])


def _run(query_builder, checkpoint: str, sink) -> None:
    q = (query_builder.writeStream.outputMode("update")
         .option("checkpointLocation", checkpoint)
         .foreachBatch(sink)
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()


def tick_bars_stream(spark: SparkSession, root: str, out: str | None = None, feed: str | None = None,
                     files_per_trigger: int | None = None) -> DataFrame:
    """Run the daily-bar stream until the feed is caught up; returns the bar table.

    ``feed`` is where tick files land (default: the trade_ticks table under
    ``root``). ``out`` holds the bar table and the
    checkpoint; running again with the same ``out`` resumes where the last
    run stopped. A new folder is used when none is given.
    """
    out = out or run_folder(spark, "tick_bars_stream")
    table = f"{out}/daily_bars"

    def sink(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(spark, batch, table, ["symbol", "date"], batch_id)

    feed = feed or f"{root.rstrip('/')}/trade_ticks.parquet"
    _run(daily_bar_updates(tick_stream(spark, feed, files_per_trigger)), f"{out}/_checkpoint", sink)
    return sinks.read_table(spark, table, ["symbol", "date"]).select(*BAR_COLUMNS)


def merge_quotes(stored: DataFrame | None, changed_days: DataFrame) -> DataFrame:
    """New quote state for the symbols in ``changed_days``.

    A quote needs a symbol's two latest days. The stored state holds them
    (last day and previous close); the batch's changed days override
    stored days with the same date; the two latest dates win. A late tick
    on an older day changes nothing here, one on the previous day updates
    the previous close.
    """
    days = changed_days.select("symbol", "date", F.col("close").alias("price"), F.col("high").alias("day_high"),
                               F.col("low").alias("day_low"), "volume", F.lit(1).alias("src"))
    if stored is not None:
        mine = stored.join(changed_days.select("symbol").distinct(), "symbol", "left_semi")
        last = mine.select("symbol", "date", F.col("last_price").alias("price"), "day_high", "day_low", "volume",
                           F.lit(0).alias("src"))
        prev = mine.filter(F.col("prev_date").isNotNull()).select(
            "symbol", F.col("prev_date").alias("date"), F.col("previous_close").alias("price"),
            F.lit(None).cast("double").alias("day_high"), F.lit(None).cast("double").alias("day_low"),
            F.lit(None).cast("double").alias("volume"), F.lit(0).alias("src"))
        days = days.unionByName(last).unionByName(prev)
    pick = Window.partitionBy("symbol", "date").orderBy(F.col("src").desc())
    days = days.withColumn("__k", F.row_number().over(pick)).filter("__k = 1")
    newest = Window.partitionBy("symbol").orderBy(F.col("date").desc())
    ranked = days.withColumn("__r", F.row_number().over(newest)).filter(F.col("__r") <= 2)
    return ranked.groupBy("symbol").agg(
        F.max_by(F.struct("date", "price", "day_high", "day_low", "volume"), "date").alias("last"),
        F.min_by(F.struct(F.col("date").alias("d"), F.col("price").alias("p")),
                 F.when(F.col("__r") == 2, F.col("date"))).alias("prev")
    ).select("symbol", F.col("last.date").alias("date"), F.col("last.price").alias("last_price"),
             F.col("last.day_high").alias("day_high"), F.col("last.day_low").alias("day_low"),
             F.col("last.volume").alias("volume"), F.col("prev.d").alias("prev_date"),
             F.col("prev.p").alias("previous_close"))


def live_quote_stream(spark: SparkSession, root: str, out: str | None = None, feed: str | None = None,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Keep one quote row per symbol current from the tick feed; returns the quote table
    with market cap from the instruments' shares outstanding."""
    out = out or run_folder(spark, "live_quote_stream")
    table = f"{out}/quote_state"

    def sink(batch: DataFrame, batch_id: int) -> None:
        stored = sinks.read_table(spark, table, ["symbol"], before=batch_id)
        sinks.write_batch(spark, merge_quotes(stored, batch).select(*QUOTE_STATE), table, ["symbol"], batch_id)

    feed = feed or f"{root.rstrip('/')}/trade_ticks.parquet"
    _run(daily_bar_updates(tick_stream(spark, feed, files_per_trigger)), f"{out}/_checkpoint", sink)
    shares = read_table(spark, root, "instruments").select("symbol", "shares")
    return (sinks.read_table(spark, table, ["symbol"]).join(shares, "symbol", "left")
            .select("symbol", "date", "last_price", "previous_close", "day_high", "day_low", "volume",
                    (F.col("last_price") * F.col("shares")).alias("market_cap")))
