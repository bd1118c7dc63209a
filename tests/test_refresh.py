"""A refreshed indicator table equals the one computed from all downloads at once."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from candela.plans import refresh, series
from candela.sources.tables import read_table
from tests.compare import assert_same_rows, spark_rows
from tests.synthetic import bar_rows, write_root

COLUMNS = series.INDICATOR_TABLE_COLUMNS


def same(got, want, context=""):
    assert_same_rows(spark_rows(got.select(*COLUMNS)), spark_rows(want.select(*COLUMNS)), 2, COLUMNS, rel=1e-9, context=context)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_refresh_equals_a_full_run(spark, data_root, scale):
    root, store = f"{data_root}/{scale}", f"{tempfile.mkdtemp(prefix='refresh-')}/t"
    renewed = refresh.indicator_refresh(spark, root, store=store)
    full = series.indicator_frame(spark, root)
    same(refresh.read_indicators(spark, store), full, "table")
    raw = read_table(spark, root, "daily_bars")
    first = raw.filter(F.col("fetched_at") >= F.lit("2025-01-03T00:00:00Z").cast("timestamp")).groupBy("symbol").agg(
        F.min("date").alias("first"))
    assert renewed.count() > 0
    same(renewed, full.join(first, "symbol").filter("date >= first"), "renewed")
    same(refresh.indicator_refresh(spark, root, store=store), renewed, "again")


def test_added_revised_and_voided_bars(spark):
    def at(rows, hour):
        return [(*r[:8], dt.datetime(2025, 1, 2, hour)) for r in rows]

    # AAA runs over two years; BBB has a few bars only, years before its new one; CCC is new
    a, b, c = bar_rows("AAA", 420, seed=1), bar_rows("BBB", 70, seed=2, start=dt.date(2014, 1, 6)), bar_rows("CCC", 30, seed=3)
    late = [(*b[-1][:1], dt.date(2021, 6, 1), *b[-1][2:])]
    revised, voided = (*a[300][:5], a[300][5] * 1.1, *a[300][6:]), (*a[310][:7], None, a[310][8])
    parts = [at(a[:400] + b, 1), at(a[400:410] + late, 2), at([revised, voided] + c, 3), at(a[410:] + [a[310]], 4)]
    store = f"{tempfile.mkdtemp(prefix='refresh-')}/t"
    for i in range(len(parts)):
        root = write_root(spark, {"daily_bars": parts[i]})
        so_far = write_root(spark, {"daily_bars": [r for part in parts[:i + 1] for r in part]})
        refresh.refresh_indicators(spark, read_table(spark, root, "daily_bars"), store)
        same(refresh.read_indicators(spark, store), series.indicator_frame(spark, so_far), f"part {i}")
    assert refresh.refresh_indicators(spark, read_table(spark, root, "daily_bars").filter("false"), store).count() == 0
