"""Analysis jobs on small invented series, with expected values worked out by hand."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from candela.plans import analysis, risk, series, valuation
from candela.sources import vendor_bars
from candela.sources.schemas import DAILY_BARS
from candela.sources.tables import read_table
from tests.synthetic import bar_rows, write_root

FETCHED = dt.datetime(2025, 1, 2)


def closes(symbol, values, adjusted=None):
    """Daily bars from 1 January 2024 with all four prices equal."""
    return [(symbol, dt.date(2024, 1, 1 + i), c, c, c, c, a, 1.0, FETCHED)
            for i, (c, a) in enumerate(zip(values, adjusted or values))]


def instrument(symbol, asset_class, ordinal):
    return (symbol, symbol, asset_class, ordinal, None, "USD", None, dt.date(2000, 1, 3))


def test_class_index_is_the_mean_of_its_symbols_returns(spark):
    root = write_root(spark, {
        "daily_bars": closes("A", [100.0, 110.0, 99.0]) + closes("B", [100.0, 130.0]) + closes("C", [5.0])
        + closes("unlisted", [1.0, 9.0]) + closes("^BRDX", [100.0, 110.0, 121.0]),
        "instruments": [instrument("A", "equity", 1), instrument("B", "equity", 2), instrument("C", "equity", 3),
                        instrument("^BRDX", "index", 4)]})
    rows = {r.asset_class: r for r in analysis.sector_rollup(spark, root).collect()}
    assert set(rows) == {"equity", "index"}
    equity = rows["equity"]           # returns: mean(0.1, 0.3) = 0.2, then A alone: -0.1
    assert (equity.n_symbols, equity.n_days, equity.last_date) == (2, 2, dt.date(2024, 1, 3))
    assert equity.last_level == pytest.approx(1.2 * 0.9)
    assert equity.max_drawdown == pytest.approx(-0.1)
    assert equity.annualized_volatility == pytest.approx(0.3 / math.sqrt(2) * math.sqrt(252))


def test_adjusted_prices_hide_a_split(spark):
    # two shares for one after the second bar: closes halve, adjusted closes do not move
    root = write_root(spark, {"daily_bars": closes("S", [100.0, 100.0, 50.0, 50.0], [50.0, 50.0, 50.0, 50.0])
                              + closes("Z", [0.0], [1.0])})
    (row,) = analysis.adjusted_analysis(spark, root).collect()
    assert (row.symbol, row.n_bars, row.last_close, row.daily_return, row.max_drawdown) == ("S", 4, 50.0, 0.0, 0.0)


def test_uploaded_series_match_the_same_bars_in_the_vendor_table(spark):
    bars = bar_rows("AAA", 80, seed=3)
    # invented upload of the same bars in reverse order, and a second file without dates
    dated = ["Date,Open,High,Low,Close,Volume"] + [f"{b[1]},{b[2]},{b[3]},{b[4]},{b[5]},{b[7]}" for b in bars[::-1]]
    undated = ["Open,High,Low,Close", "1,1,1,1", "2,2,2,2", "1,1,1,1"]
    root = write_root(spark, {"daily_bars": bars, "upload_lines": [
        (name, i + 1, line) for name, text in (("aaa_1.csv", dated), ("aaa_2.csv", undated))
        for i, line in enumerate(text)]})
    rows = {r.file_name: r.asDict() for r in analysis.upload_analysis(spark, root).collect()}
    assert set(rows) == {"aaa_1.csv", "aaa_2.csv"}
    expected = series.all_indicators(spark, root).orderBy(F.desc("date")).first().asDict()
    expected |= risk.risk_summary(spark, root).first().asDict()
    for name in (*series.ind.INDICATOR_COLUMNS, *analysis.RISK_COLUMNS):
        assert rows["aaa_1.csv"][name] == pytest.approx(expected[name]), name
    short = rows["aaa_2.csv"]
    assert (short["symbol"], short["n_bars"], short["last_date"], short["last_close"]) == ("AAA", 3, None, 1.0)
    assert short["max_drawdown"] == pytest.approx(-0.5)


def test_signal_outcomes_add_up(spark):
    root = write_root(spark, {"daily_bars": closes("A", [1.0, 2.0, 1.0]) + bar_rows("B", 40, seed=1)})
    rows = {(r.signal, r.state): r for r in analysis.signal_outcomes(spark, root).collect()}
    everything = rows["all", "all"]
    assert (everything.n_bars, everything.n_symbols) == (2 + 39, 2)
    for signal in ("up_bar", "momentum_up"):
        assert sum(r.n_bars for (s, _), r in rows.items() if s == signal) == everything.n_bars
    closing = [b[5] for b in bar_rows("B", 40, seed=1)]
    returns = [1.0, -0.5] + [b / a - 1 for a, b in zip(closing, closing[1:])]
    assert everything.mean_next_return == pytest.approx(sum(returns) / len(returns))
    assert everything.share_up == pytest.approx(sum(r > 0 for r in returns) / len(returns))


def test_term_structure_orders_open_contracts(spark):
    def quote(number, code, day, days, futures, spot=100.0):
        return (number, code, "X=F", spot, futures, 0.05, 0.0, days, dt.datetime(2024, 3, day, 12))

    root = write_root(spark, {"futures_quotes": [
        quote(1, "XM", 1, 100, 104.0), quote(2, "XM", 10, 91, 103.0), quote(2, "XM", 10, 91, 103.0),
        quote(3, "XM", 10, 91, 102.0, spot=None), quote(4, "XH", 10, 20, 99.0), quote(5, "XOLD", 1, 5, 90.0)]})
    near, far = valuation.futures_term_structure(spark, root).orderBy("position").collect()
    assert (near.contract_code, near.position, near.expiry, near.state) == ("XH", 1, dt.date(2024, 3, 30), "Backwardation")
    assert (near.spread_to_next, far.spread_to_next) == (4.0, None)
    assert (far.contract_code, far.futures) == ("XM", 103.0)
    assert far.implied_carry == pytest.approx(math.log(1.03) * 365 / 91)


def test_second_load_rewrites_only_touched_partitions(spark, tmp_path):
    store = str(tmp_path / "store")

    def load(rows):
        return vendor_bars.ingest(spark, spark.createDataFrame(rows, DAILY_BARS), store)

    old = ("A", dt.date(2020, 5, 4), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, FETCHED)
    load([old, *closes("A", [1.0, 2.0])])
    assert load(closes("A", [1.0, 2.0, 3.0])).count() == 4
    assert [p.name for p in (tmp_path / "store" / "v=2").glob("year=*")] == ["year=2024"]
    assert [r.close for r in vendor_bars.read_store(spark, store, ["A"]).orderBy("date").collect()] == [1.0, 1.0, 2.0, 3.0]


def test_a_renamed_column_is_an_error(spark, tmp_path):
    spark.createDataFrame(closes("A", [1.0]), DAILY_BARS).withColumnRenamed("close", "last").write.parquet(
        str(tmp_path / "daily_bars.parquet"))
    with pytest.raises(ValueError, match="lacks close"):
        read_table(spark, str(tmp_path), "daily_bars")
