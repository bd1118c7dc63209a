"""Scans of the raw tables stored as ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candela.sources import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema; a column that the files lack is an error, not all NULL."""
    path, schema = f"{root.rstrip('/')}/{name}.parquet", schemas.BY_NAME[name]
    missing = set(schema.names) - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{path} lacks {', '.join(sorted(missing))}")
    return spark.read.schema(schema).parquet(path)
