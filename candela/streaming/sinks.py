"""Tables kept current by micro-batches, safe to stop at any moment.

A table is a folder of batches. Every batch writes the rows that it changed
into a new folder and touches nothing else; a row's newest batch is its value.
A folder counts once Spark has committed it, so a stopped write is never read,
and a batch that runs again after a restart adds the same rows once more,
which changes nothing. Now and then a batch also writes the whole table, from
which later reads start.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WHOLE_EVERY = 32          # batches between two whole copies of a table
_FOLDER = re.compile(r"^(batch|whole)-(\d+)-")


def _folders(spark: SparkSession, path: str) -> list[tuple[int, bool, str]]:
    """``(batch, whole, folder)`` of all committed folders."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    root = hadoop.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for status in fs.listStatus(root) if fs.exists(root) else []:
        m = _FOLDER.match(status.getPath().getName())
        if m and fs.exists(hadoop.Path(status.getPath(), "_SUCCESS")):
            found.append((int(m[2]), m[1] == "whole", status.getPath().toString()))
    return sorted(found)


def read_table(spark: SparkSession, path: str, key: list[str], before: int | None = None) -> DataFrame | None:
    """The newest row of every key, from batches below ``before``; None if there are none."""
    folders = [f for f in _folders(spark, path) if before is None or f[0] < before]
    if not folders:
        return None
    start = max((batch for batch, whole, _ in folders if whole), default=-1)
    chosen = [f for batch, whole, f in folders if batch > start or (whole and batch == start)]
    rows = spark.read.schema(spark.read.parquet(folders[-1][2]).schema).parquet(*chosen)
    values = [c for c in rows.columns if c not in (*key, "batch")]
    return (rows.groupBy(*key).agg(F.max_by(F.struct(*values), "batch").alias("row"))
            .select(*[c if c in key else f"row.{c}" for c in rows.columns if c != "batch"]))


def write_batch(spark: SparkSession, updates: DataFrame, path: str, key: list[str], batch: int) -> None:
    """Adds the changed rows of one batch. ``updates`` has one row for each key."""
    updates.withColumn("batch", F.lit(batch).cast("long")).write.parquet(f"{path}/batch-{batch:012d}-{uuid.uuid4().hex}")
    if batch and batch % WHOLE_EVERY == 0:
        table = read_table(spark, path, key, batch + 1)
        table.withColumn("batch", F.lit(batch).cast("long")).write.parquet(f"{path}/whole-{batch:012d}-{uuid.uuid4().hex}")
