"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; the component is its smallest node.

    Alternates two steps until nothing changes. First each node's larger
    neighbours move to its smallest neighbour, then its smaller ones do. Both
    are an aggregate and a join, so no node's neighbours meet in one place.
    Every pass is stored in ``folder``, which also cuts the lineage.
    """
    spark = links.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema("u bigint, v bigint").parquet(f"{folder}/{name}")

    def mark(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    # a link points from the larger node u to the smaller v
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .filter("u <> v").distinct(), "pass-0")
    before, turn = mark(edges), 0
    while before[0]:
        turn += 1
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .filter("u <> v").distinct())
        small = large.groupBy("u").agg(F.min("v").alias("m"))
        edges = stored(large.join(small, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                                                       F.struct(F.col("v").alias("u"), F.col("m").alias("v"))))
                                                     .alias("e")).select("e.*").filter("u <> v").distinct(), f"pass-{turn}")
        now = mark(edges)
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
