"""Keyed tables that take upserts, stored as committed parquet versions.

A table at ``path`` is a series of folders ``path/v=<n>``; each is a full,
self-contained parquet dataset written by one Spark job. Spark's commit
protocol writes ``_SUCCESS`` only after every task's output is in place, so
a version without it (a job stopped half-way) is never read, and the next
commit simply takes a higher number. Readers see the newest committed
version; older versions stay as they are, readable for audit or rollback.

An upsert reads the current version, merges the updates by key and commits
the result as the next version. Re-running the same batch gives the same
rows, so a stopped load is resumed by running it again.

A large partitioned table can instead commit only the partitions that a load
changed; ``read_partitions`` then takes each partition from the newest version
that has it. Nothing here deletes versions: once no reader uses them, their
owner may remove folders whose partitions all have newer versions.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_VERSION = re.compile(r"^v=(\d+)$")


def _listing(spark: SparkSession, path: str) -> list[tuple[int, bool]]:
    """``(version, committed)`` for every version folder under ``path``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        m = _VERSION.match(status.getPath().getName())
        if status.isDirectory() and m:
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            found.append((int(m.group(1)), done))
    return sorted(found)


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    return [v for v, done in _listing(spark, path) if done]


def read_current(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The newest committed version, or None for a table not written yet.

    A partitioned version without rows holds no file to take a schema from; give ``schema`` where that can happen.
    """
    done = committed_versions(spark, path)
    if not done:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{path}/v={done[-1]}")


def newest_partitions(spark: SparkSession, path: str, partition_by: list[str]) -> dict[tuple[str, ...], int]:
    """The newest committed version that holds each partition."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join([path, "v=*", *[f"{c}=*" for c in partition_by]]))
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(folder) or []
    done = set(committed_versions(spark, path))
    newest: dict[tuple[str, ...], int] = {}
    for status in found:
        version, *values = [part.split("=", 1)[1] for part in
                            status.getPath().toString().split("/")[-1 - len(partition_by):]]
        if int(version) in done:
            newest[tuple(values)] = max(int(version), newest.get(tuple(values), 0))
    return newest


def read_partitions(spark: SparkSession, path: str, schema: StructType, partition_by: list[str],
                    wanted: set[tuple[str, ...]] | None = None) -> DataFrame:
    """Each partition as of the newest committed version that holds it; only the ``wanted`` values, if given."""
    folders = ["/".join([path, f"v={v}", *[f"{c}={x}" for c, x in zip(partition_by, values)]])
               for values, v in newest_partitions(spark, path, partition_by).items() if wanted is None or values in wanted]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*schema.names)


def commit(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None,
           sort_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the next version and return it read back from storage."""
    listing = _listing(spark, path)
    version = (listing[-1][0] + 1) if listing else 1
    target = f"{path}/v={version}"
    out = df
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return spark.read.schema(df.schema).parquet(target)


def merge_latest(current: DataFrame | None, updates: DataFrame, key: list[str],
                 newer: str | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``newer`` value; on equal values (or
    when ``newer`` is None) the update replaces the stored row."""
    if current is None:
        rows = updates.withColumn("__src", F.lit(1))
    else:
        rows = updates.withColumn("__src", F.lit(1)).unionByName(
            current.select(*updates.columns).withColumn("__src", F.lit(0)))
    value_cols = [c for c in updates.columns if c not in key]
    rank = F.struct(*( [F.col(newer)] if newer else []), F.col("__src"))
    return (rows.groupBy(*key).agg(F.max_by(F.struct(*value_cols), rank).alias("__row"))
            .select(*key, "__row.*"))


def upsert(spark: SparkSession, updates: DataFrame, path: str, key: list[str], newer: str | None = None,
           partition_by: list[str] | None = None, sort_by: list[str] | None = None) -> DataFrame:
    """Merge ``updates`` into the table at ``path`` and commit the next version."""
    merged = merge_latest(read_current(spark, path), updates, key, newer)
    return commit(spark, merged.select(*updates.columns), path, partition_by, sort_by)
