"""Ingest rules: uploaded CSVs, the vendor bar store and its laws, wide exports."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from candela.plans import  valuation
from candela.operators import options as opt
from candela.sources import vendor_bars
from candela.sources.tables import read_table
from tests.synthetic import write_root


def lines(file_name, text_lines):
    return [(file_name, i + 1, t) for i, t in enumerate(text_lines)]


def bar(symbol, day, close, fetched, volume=1.0):
    return (symbol, dt.date(2024, 1, day), close, close, close, close, close, volume,
            dt.datetime(2024, 2, 1, fetched))


def test_bar_store_upserts_in_halves_equal_one_load(spark):
    rows = [bar("A", 2, 10.0, 1), bar("A", 2, 10.0, 1), bar("A", 2, 11.0, 5), bar("A", 3, 12.0, 1),
            bar("A", 3, 12.5, 6, volume=None), bar("B", 2, 5.0, 2), bar("B", 3, 6.0, 3)]
    root = write_root(spark, {"daily_bars": rows})
    raw = read_table(spark, root, "daily_bars")
    once = tempfile.mkdtemp(prefix="store-")
    halves = tempfile.mkdtemp(prefix="store-")
    all_at_once = sorted(map(tuple, vendor_bars.ingest(spark, raw, once).collect()))
    vendor_bars.ingest(spark, raw.filter(F.hour("fetched_at") <= 3), halves)
    in_halves = sorted(map(tuple, vendor_bars.ingest(spark, raw.filter(F.hour("fetched_at") > 3), halves).collect()))
    assert all_at_once == in_halves
    # the latest download of A on the 3rd lacks volume: the bar is dropped, the older one does not return
    assert [(r[0], r[1].day, r[5]) for r in all_at_once] == [("A", 2, 11.0), ("B", 2, 5.0), ("B", 3, 6.0)]
    rerun = sorted(map(tuple, vendor_bars.ingest(spark, raw.unionByName(raw), once).collect()))
    assert rerun == all_at_once
    rejected = vendor_bars.read_set_aside(spark, once).collect()
    assert [(r.symbol, r.date.day) for r in rejected] == [("A", 3)] and "volume" in rejected[0].reason


def test_chain_implied_volatility_reprices(spark, data_root):
    root = f"{data_root}/sf0.01"
    iv = valuation.chain_implied_volatility(spark, root)
    q = read_table(spark, root, "option_chain_quotes").select("quote_id", "underlying_price", "strike", "expiry",
                                                              "last_price", "option_type")
    t = F.datediff("expiry", "quote_date").cast("double") / 365.0
    solved = iv.filter(F.col("iv").isNotNull()).join(q, "quote_id")
    priced = solved.select("quote_id", "last_price", "iv", opt.bs_price(
        F.col("underlying_price"), F.col("strike"), t, F.lit(0.065), F.col("iv"), F.lit(0.0),
        F.col("option_type") == "call").alias("p"))
    assert priced.count() > 0
    bad = priced.filter(F.abs(F.col("p") - F.col("last_price")) > 1e-6 * F.greatest(F.lit(1.0), F.col("last_price")))
    assert bad.count() == 0
    assert iv.filter((F.col("iv") < 1e-4) | (F.col("iv") > 5)).count() == 0
