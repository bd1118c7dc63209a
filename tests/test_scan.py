"""Exponential sums against their recurrence, over long series and long quiet stretches."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from candela.functions import scan


def recurrence(u, d):
    out, s = [], 0.0
    for x in u:
        s = d * s + x
        out.append(s)
    return np.array(out)


def test_hundred_thousand_rows_equal_the_recurrence(spark):
    rows = spark.range(100_000).withColumns({
        "symbol": F.lit("A"), "i": F.col("id"),
        # values with sign, and a sum that stays quiet for thousands of rows at a time
        "x": F.sin(F.col("id") / 50) + 0.5, "quiet": F.when(F.col("id") % 7000 < 900, F.col("id") % 13 + 0.25).otherwise(0.0)})
    got = scan.decayed_sums(rows, {"a": (F.col("x"), 0.9), "b": (F.col("quiet"), 13 / 14), "c": (F.col("quiet"), 0.9)})
    assert "collect_list" not in got._jdf.queryExecution().executedPlan().toString()
    assert got.columns == [*rows.columns, "a", "b", "c"]
    got = got.orderBy("i").toPandas()
    assert got.a.to_numpy() == pytest.approx(recurrence(got.x, 0.9), rel=1e-9, abs=1e-12)
    for name, d in (("b", 13 / 14), ("c", 0.9)):
        want = recurrence(got.quiet, d)
        shown = want > 1e-290                          # below, numbers lose digits
        assert got[name].to_numpy()[shown] == pytest.approx(want[shown], rel=1e-9, abs=0)


def test_very_different_decays_go_together(spark):
    rows = spark.range(300).select(F.lit("A").alias("symbol"), F.col("id").alias("i"), (F.col("id") % 7.0).alias("x"))
    got = scan.decayed_sums(rows, {"fast": (F.col("x"), 0.2), "slow": (F.col("x"), 0.999)}).orderBy("i").toPandas()
    assert got.fast.to_numpy() == pytest.approx(recurrence(got.x, 0.2), rel=1e-9)
    assert got.slow.to_numpy() == pytest.approx(recurrence(got.x, 0.999), rel=1e-9)


def test_series_do_not_mix(spark):
    rows = spark.range(6000).select(F.when(F.col("id") % 2 == 0, "A").otherwise("B").alias("symbol"),
                                    F.floor(F.col("id") / 2).alias("i"), (F.col("id") % 2 + 1.0).alias("x"))
    got = scan.decayed_sum(rows, F.col("x"), 0.5, "s").filter("i = 2999").collect()
    assert {r.symbol: round(r.s, 12) for r in got} == {"A": 2.0, "B": 4.0}
