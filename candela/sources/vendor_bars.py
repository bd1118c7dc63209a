"""The clean bar store fed by vendor daily-bar downloads.

The store keeps the latest download of every ``(symbol, date)``. A bar whose
latest download lacks a price or volume is kept aside with a ``reason``, so
that a later load still knows that the older, complete download is
superseded. Each load merges its downloads by ``fetched_at``, so loading in
several batches gives the same store as loading everything at once, and
running a stopped load again changes nothing.

Bars are partitioned by year and a hash bucket of ``symbol``, and sorted by
``(symbol, date)`` within files: a per-symbol read touches one bucket and,
through Parquet statistics, few row groups. A load reads and rewrites only the
partitions that it has downloads for, in one commit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from candela.sources.bars import OHLCV, latest_downloads
from candela.sources.schemas import DAILY_BARS
from candela.sources.store import commit, read_partitions

STORE_COLUMNS = tuple(DAILY_BARS.names)
BUCKETS = 16
PARTITIONS = ["year", "bucket"]
STORED = StructType([*DAILY_BARS.fields, StructField("reason", StringType()), StructField("year", IntegerType()),
                     StructField("bucket", IntegerType())])


def symbol_bucket() -> Column:
    return F.pmod(F.xxhash64(F.col("symbol")), F.lit(BUCKETS)).cast("int")


def missing_reason() -> Column:
    """What an incomplete bar lacks; NULL for a complete one."""
    gaps = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in OHLCV]), lambda x: x.isNotNull())
    return F.when(F.size(gaps) > 0, F.concat(F.lit("latest download lacks "), F.array_join(gaps, ", ")))


def ingest(spark: SparkSession, downloads: DataFrame, store: str) -> DataFrame:
    """Merge ``downloads`` (raw daily_bars rows) into the store; returns all stored bars."""
    place = {"year": F.year("date"), "bucket": symbol_bucket()}
    # at most one row for each year and bucket
    touched = {(str(r.year), str(r.bucket)) for r in
               downloads.select(*[c.alias(n) for n, c in place.items()]).distinct().collect()}
    if touched:
        before = read_partitions(spark, store, STORED, PARTITIONS, touched)
        latest = latest_downloads(downloads.select(*STORE_COLUMNS).unionByName(before.select(*STORE_COLUMNS)))
        merged = latest.withColumns({"reason": missing_reason(), **place}).select(*STORED.names)
        # ranges give as many tasks and files as the data needs, each with few partitions
        commit(spark, merged.repartitionByRange(*PARTITIONS, "symbol", "date"), store, partition_by=PARTITIONS,
               sort_by=[*PARTITIONS, "symbol", "date"])
    return read_store(spark, store)


def read_store(spark: SparkSession, store: str, symbols: list[str] | None = None) -> DataFrame:
    """Stored complete bars, optionally of a few symbols (pruned to their buckets)."""
    bars = read_partitions(spark, store, STORED, PARTITIONS).filter(F.col("reason").isNull())
    if symbols is not None:
        named = spark.createDataFrame([(s,) for s in symbols], "symbol string")
        buckets = [r.bucket for r in named.select(symbol_bucket().alias("bucket")).distinct().collect()]
        bars = bars.filter(F.col("bucket").isin(buckets) & F.col("symbol").isin(list(symbols)))
    return bars.select(*STORE_COLUMNS)


def read_set_aside(spark: SparkSession, store: str) -> DataFrame:
    """Incomplete bars, with the ``reason`` why each is not in the store."""
    return (read_partitions(spark, store, STORED, PARTITIONS).filter(F.col("reason").isNotNull())
            .select(*STORE_COLUMNS, "reason"))
