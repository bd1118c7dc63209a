"""The stored indicator table, kept up to date without redoing its history.

Every stored bar carries its indicators and the state of its exponential means.
New downloads of a symbol change its bars from their earliest date on, and
nothing before. So a refresh takes the last fifty stored bars before that date
and goes on from there. It reads and rewrites only the years and symbol buckets
that change, and looks farther back only for symbols with few bars in the year
before.

Bars whose latest download is incomplete stay in the table with a ``reason``
and without indicators. A later load thus knows that older downloads are
superseded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from candela.operators.indicators import INDICATOR_COLUMNS, LONGEST_WINDOW, STATE_COLUMNS, add_all_indicators
from candela.plans.series import INDICATOR_TABLE_COLUMNS
from candela.session import run_folder
from candela.sources import vendor_bars
from candela.sources.bars import latest_downloads
from candela.sources.store import commit, committed_versions, newest_partitions, read_partitions
from candela.sources.tables import read_table

PLACE = vendor_bars.PARTITIONS
_BARS = [f for f in vendor_bars.STORED if f.name not in PLACE]
STORED = StructType([
    *_BARS, *[StructField(c, DoubleType()) for c in INDICATOR_COLUMNS],
    *[StructField(c, LongType() if c == "position" else DoubleType()) for c in STATE_COLUMNS],
    *[f for f in vendor_bars.STORED if f.name in PLACE]])


def read_indicators(spark: SparkSession, store: str) -> DataFrame:
    """The stored indicator table."""
    return (read_partitions(spark, store, STORED, PLACE).filter(F.col("reason").isNull())
            .select(*INDICATOR_TABLE_COLUMNS))


def _last_bars(stored: DataFrame, changed: DataFrame) -> DataFrame:
    """Each changed symbol's last complete bars before its first new date."""
    newest = Window.partitionBy("symbol").orderBy(F.desc("date"))
    return (stored.filter(F.col("reason").isNull()).join(changed, "symbol").filter(F.col("date") < F.col("since"))
            .withColumn("back", F.row_number().over(newest)).filter(F.col("back") <= LONGEST_WINDOW)
            .select(*stored.columns))


def refresh_indicators(spark: SparkSession, downloads: DataFrame, store: str) -> DataFrame:
    """Merges raw ``daily_bars`` rows into the indicator table; returns the renewed rows.

    These are, for each symbol with a download, its bars from the earliest
    downloaded date on. Loading in several parts, or the same part again, gives
    the same table.
    """
    changed = downloads.groupBy("symbol").agg(F.min("date").alias("since"))
    # at most one row for each bucket
    first_year = {r.bucket: r.year for r in changed.groupBy(vendor_bars.symbol_bucket().alias("bucket"))
                  .agg(F.min(F.year("since")).alias("year")).collect()}
    if not first_year:
        return spark.createDataFrame([], STORED).select(*INDICATOR_TABLE_COLUMNS)
    present = newest_partitions(spark, store, PLACE)

    def stored(years_before: int) -> DataFrame:
        return read_partitions(spark, store, STORED, PLACE, {
            (year, bucket) for year, bucket in present if int(year) >= first_year.get(int(bucket), 9999) - years_before})

    back, oldest = 1, min([int(year) for year, _ in present], default=9999)
    while True:
        before = _last_bars(stored(back), changed)
        found = before.groupBy("symbol").agg(F.count("*").alias("bars"), F.min("position").alias("first"))
        short = changed.join(found, "symbol", "left").filter(
            F.col("bars").isNull() | (F.col("bars") < LONGEST_WINDOW) & (F.col("first") > 0))
        if min(first_year.values()) - back <= oldest or short.isEmpty():
            break
        back *= 2
    rewritten = stored(0).join(changed, "symbol", "left")
    later = F.coalesce(F.col("date") >= F.col("since"), F.lit(False))
    columns = list(vendor_bars.STORE_COLUMNS)
    latest = latest_downloads(downloads.select(*columns).unionByName(rewritten.filter(later).select(*columns)))
    latest = latest.withColumn("reason", vendor_bars.missing_reason())
    bars = before.unionByName(latest.filter(F.col("reason").isNull()).withColumn("new", F.lit(True)), allowMissingColumns=True)
    renewed = add_all_indicators(bars, resumable=True).filter("new").drop("new")
    table = (renewed.unionByName(latest.filter(F.col("reason").isNotNull()), allowMissingColumns=True)
             .withColumns({"year": F.year("date"), "bucket": vendor_bars.symbol_bucket()})
             .unionByName(rewritten.filter(~later).select(*STORED.names)).select(*STORED.names))
    version = commit(spark, table.repartition(*PLACE), store, partition_by=PLACE, sort_by=[*PLACE, "symbol", "date"])
    return (version.filter(F.col("reason").isNull()).join(changed, "symbol").filter(F.col("date") >= F.col("since"))
            .select(*INDICATOR_TABLE_COLUMNS))


def indicator_refresh(spark: SparkSession, root: str, since: str = "2025-01-03T00:00:00Z", store: str | None = None) -> DataFrame:
    """Brings the indicator table at ``store`` up to date with the downloads taken from ``since`` on.

    A new table (the default) first gets the earlier downloads. Returns the renewed rows.
    """
    store = store or run_folder(spark, "indicator_store")
    raw = read_table(spark, root, "daily_bars")
    new = F.col("fetched_at") >= F.lit(since).cast("timestamp")
    if not committed_versions(spark, store):
        refresh_indicators(spark, raw.filter(~new), store)
    return refresh_indicators(spark, raw.filter(new), store)
