"""Cases that once gave wrong results or stopped a job, with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from candela.functions.normal import norm_cdf
from candela.operators import correlation, options
from candela.operators import indicators as ind
from candela.plans import valuation
from candela.sources import csv_upload, vendor_bars
from candela.sources.schemas import DAILY_BARS
from candela.streaming import sinks

D0 = dt.date(2024, 1, 1)


def test_rsi_keeps_its_ratio_over_equal_closes(spark):
    closes = [100.0, 101.0, 100.5, 101.5, 103.0] + [103.0] * 200
    df = spark.createDataFrame([("A", D0 + dt.timedelta(days=i), c) for i, c in enumerate(closes)],
                               "symbol string, date date, close double")
    values = [r[0] for r in ind.rsi(df, 2).orderBy("date").select("rsi").collect()]
    assert values[-1] == pytest.approx(values[4], rel=1e-9) and None not in values[4:]


def test_undefined_correlation_is_null(spark):
    rows = [("A", D0 + dt.timedelta(days=i), float(i % 3)) for i in range(6)]
    rows += [("B", D0 + dt.timedelta(days=i), 0.5) for i in range(6)] + [("C", D0, 1.0)]
    returns = spark.createDataFrame(rows, "symbol string, date date, daily_return double")
    got = {(r.symbol_a, r.symbol_b): (r.n_obs, r.corr)
           for r in correlation.pairwise_correlation(returns, returns.select("symbol")).collect()}
    assert got["A", "B"] == (6, None) and got["A", "C"] == (1, None) and got["B", "B"] == (6, None)
    assert got["A", "A"][1] == pytest.approx(1.0)


def test_prices_need_a_positive_spot_and_strike(spark):
    book = spark.createDataFrame(
        [(1, 0.0, 100.0), (2, 100.0, 0.0), (3, 100.0, 100.0)], "contract_id long, spot double, strike double").selectExpr(
        "*", "'call' AS option_type", "30 AS days", "0.05D AS rate", "0.2D AS sigma", "0.0D AS div_yield")
    got = {r.contract_id: r for r in options.with_valuation(book).collect()}
    assert got[1].price is None and got[2].price is None and got[1].delta is None and got[3].price > 0
    assert {r.contract_id for r in options.payoff_grid(options.with_price(book), 5).collect()} == {3}
    assert spark.range(1).select(norm_cdf(F.lit(None).cast("double"))).first()[0] is None


def test_valuation_returns_the_current_book_only(spark, tmp_path):
    schema = ("contract_id long, symbol string, option_type string, spot double, strike double, days int, rate double, "
              "sigma double, div_yield double, market_price double, booked_at timestamp")
    rows = [(i, "A", "call", 100.0, 90.0, 30, 0.05, 0.2, 0.0, 11.0, dt.datetime(2024, 1, 1)) for i in (1, 2)]
    for name, book in (("one", rows), ("two", rows[:1])):
        spark.createDataFrame(book, schema).write.parquet(f"{tmp_path}/{name}/option_book.parquet")
    out = f"{tmp_path}/out"
    assert valuation.option_book_valuation(spark, f"{tmp_path}/one", out).count() == 2
    assert [r.contract_id for r in valuation.option_book_valuation(spark, f"{tmp_path}/two", out).collect()] == [1]


def test_csv_headers_and_numbers(spark):
    files = {                                              # made-up uploads
        "a_1.csv": ["Date,Open,High,Low,Close,Note,note,,", "2024-01-02,1,2,1,2,x,y,,"],
        "b_1.csv": ["Date,Open,High,Low,Close", "2024-01-02,1d,2,1,2", "2024-01-03,1,Infinity,1,2", "2024-01-04,1,2e0,.5,+2"],
        "c_1.csv": ["Date,Open,High,Close", "2024-01-02,1,2,2"],
    }
    lines = spark.createDataFrame([(f, i, line) for f, rows in files.items() for i, line in enumerate(rows, 1)],
                                  "file_name string, line_no long, line string")
    bars, bad, rejected = csv_upload.load_ohlcv_lines(lines)
    assert sorted((r.file_name, r.line_no) for r in bars.collect()) == [("a_1.csv", 2), ("b_1.csv", 4)]
    assert bars.filter("file_name = 'a_1.csv'").first().extra == {"Note": "x"}
    assert sorted((r.line_no, r.reason, r.line) for r in bad.collect()) == [
        (2, "unparseable open", files["b_1.csv"][1]), (3, "unparseable high", files["b_1.csv"][2])]
    assert [(r.file_name, r.missing) for r in rejected.collect()] == [("c_1.csv", ["Low"])]


def test_stream_table_survives_a_stopped_batch(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/table"

    def batch(number, rows):
        sinks.write_batch(spark, spark.createDataFrame(rows, "k string, v int"), path, ["k"], number)

    monkeypatch.setattr(sinks, "WHOLE_EVERY", 2)
    batch(0, [("a", 1), ("b", 1)])
    (tmp_path / "table" / "batch-000000000001-stopped").mkdir()          # a write that never finished
    assert sinks.read_table(spark, path, ["k"]).count() == 2
    for number, rows in ((1, [("a", 2)]), (1, [("a", 2)]), (2, [("c", 3)]), (3, [("b", 4)])):
        batch(number, rows)
    assert sorted(map(tuple, sinks.read_table(spark, path, ["k"]).collect())) == [("a", 2), ("b", 4), ("c", 3)]
    assert sorted(map(tuple, sinks.read_table(spark, path, ["k"], before=2).collect())) == [("a", 2), ("b", 1)]


def test_bar_store_takes_an_empty_load_first(spark, tmp_path):
    bar = ("A", D0, 1.0, 2.0, 1.0, 2.0, 2.0, 5.0, dt.datetime(2024, 1, 2))
    store = f"{tmp_path}/store"
    assert vendor_bars.ingest(spark, spark.createDataFrame([], DAILY_BARS), store).count() == 0
    assert vendor_bars.ingest(spark, spark.createDataFrame([bar], DAILY_BARS), store).count() == 1
