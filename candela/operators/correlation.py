"""Pairwise return correlation with pairwise deletion.

Each pair is measured over exactly the dates on which both symbols have a
return. The returns are joined to themselves on ``date`` with
``symbol_a <= symbol_b``; the joined rows stream straight into a partial
aggregate per pair inside the join's task, so only per-pair partial sums
are shuffled. Each date holds at most one row per chosen symbol, so no join
key is hot. The result is mirrored to give every ordered pair, and pairs
that share no date get ``n_obs`` 0 and NULL correlation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_frame(symbols: DataFrame) -> DataFrame:
    """Every ordered pair ``(symbol_a, symbol_b)`` of a one-column symbol frame."""
    names = symbols.select("symbol").distinct()
    listed = names.agg(F.collect_list("symbol").alias("names")).withColumn("one", F.lit(1))
    return (names.withColumn("one", F.lit(1)).join(F.broadcast(listed), "one")
            .select(F.col("symbol").alias("symbol_a"), F.explode("names").alias("symbol_b")))


def pairwise_correlation(returns: DataFrame, symbols: DataFrame, ret: str = "daily_return") -> DataFrame:
    """``(symbol_a, symbol_b, n_obs, corr)`` for every ordered pair of ``symbols``.

    ``returns`` holds ``symbol, date, <ret>``; ``symbols`` one row per chosen symbol.
    """
    r = returns.filter(F.col(ret).isNotNull()).select("symbol", "date", F.col(ret).alias("r"))
    a = r.select(F.col("symbol").alias("symbol_a"), "date", F.col("r").alias("x"))
    b = r.select(F.col("symbol").alias("symbol_b"), "date", F.col("r").alias("y"))
    stats = (a.join(b, "date").filter(F.col("symbol_a") <= F.col("symbol_b"))
             .groupBy("symbol_a", "symbol_b")
             .agg(F.count("*").alias("n_obs"), F.covar_samp("x", "y").alias("cov"),
                  F.stddev_samp("x").alias("sx"), F.stddev_samp("y").alias("sy")))
    corr = F.try_divide(F.col("cov"), F.col("sx") * F.col("sy"))
    upper = stats.select("symbol_a", "symbol_b", "n_obs",
                         # greatest and least skip NULLs, so an undefined correlation is set apart
                         F.when(corr.isNotNull(), F.least(F.greatest(corr, F.lit(-1.0)), F.lit(1.0))).alias("corr"))
    lower = (upper.filter(F.col("symbol_a") != F.col("symbol_b"))
             .select(F.col("symbol_b").alias("symbol_a"), F.col("symbol_a").alias("symbol_b"), "n_obs", "corr"))
    measured = upper.unionByName(lower)
    return (pair_frame(symbols).join(measured, ["symbol_a", "symbol_b"], "left")
            .select("symbol_a", "symbol_b", F.coalesce("n_obs", F.lit(0)).cast("long").alias("n_obs"), "corr"))
