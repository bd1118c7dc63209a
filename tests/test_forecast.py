"""Forecasting laws on synthetic bars with a planted dependence on one lagged return."""

import pytest
from pyspark.sql import functions as F
from candela.plans import forecast
from tests.synthetic import bar_rows, write_root


@pytest.fixture(scope="module")
def root(spark):
    rows = bar_rows("AAA", 330, seed=1) + bar_rows("BBB", 300, seed=2) + bar_rows("CCC", 109 + 50 - 50, seed=3)
    return write_root(spark, {"daily_bars": rows})


def test_trainable_and_split_sizes(spark, root):
    t = {r.symbol: r for r in forecast.trainable_symbols(spark, root).collect()}
    assert t["AAA"].n_feature_rows == 330 - 50 and t["AAA"].trainable
    assert t["CCC"].n_bars == 109 and t["CCC"].n_feature_rows == 59 and not t["CCC"].trainable
    split = forecast.time_split(spark, root).filter("symbol = 'AAA'").groupBy("split").count().collect()
    counts = {r.split: r["count"] for r in split}
    assert counts == {"train": 224, "test": 56}


def test_folds_expand_and_never_look_ahead(spark, root):
    folds = forecast.walk_forward_folds(spark, root).filter("symbol = 'AAA'")
    sizes = {(r.fold, r.role): r["count"] for r in folds.groupBy("fold", "role").count().collect()}
    assert sizes == {(1, "train"): 56, (1, "validate"): 56, (2, "train"): 112, (2, "validate"): 56,
                     (3, "train"): 168, (3, "validate"): 56}
    bounds = folds.groupBy("fold").agg(
        F.max(F.when(F.col("role") == "train", F.col("date"))).alias("last_train"),
        F.min(F.when(F.col("role") == "validate", F.col("date"))).alias("first_val")).collect()
    assert all(b.last_train < b.first_val for b in bounds)


def test_pooled_forest_laws_and_planted_signal(spark, root):
    scored = forecast.pooled_forecast_backtest(spark, root)
    rows = forecast.pooled_rows(spark, root)
    days = sorted({r.date for r in rows.select("date").collect()})
    split = days[int(0.8 * len(days))]
    later = rows.filter(F.col("date") >= F.lit(split)).select("symbol", "date")
    assert sorted(map(tuple, scored.select("symbol", "date").collect())) == sorted(map(tuple, later.collect()))
    low, high = rows.filter(F.col("target_date") < F.lit(split)).agg(F.min("target_return"), F.max("target_return")).first()
    for r in scored.collect():
        assert low - 1e-12 <= r.predicted_return <= high + 1e-12
        assert r.predicted_close == pytest.approx(r.close * (1 + r.predicted_return), rel=1e-12)
    # next return = 0.8 * return two bars before it, i.e. return_lag_1 of the feature row
    assert forecast.pooled_feature_importance(spark, root).filter("rank = 1").first().feature == "return_lag_1"


def test_feature_rows_are_built_once_for_an_input(spark):
    fresh = write_root(spark, {"daily_bars": bar_rows("AAA", 180, seed=5)})
    built = spark.sparkContext.accumulator(0)
    plain = forecast.pooled_rows

    def counted(batches):
        for batch in batches:
            built.add(batch.num_rows)
            yield batch

    def watched(*given):
        rows = plain(*given)
        return rows.mapInArrow(counted, rows.schema)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(forecast, "pooled_rows", watched)
        assert forecast.pooled_forecast_backtest(spark, fresh).count() > 0
        assert forecast.history_with_forecast(spark, fresh).count() == 35
    assert built.value == plain(spark, fresh).count()


def test_price_level_does_not_matter(spark):
    rows = bar_rows("AAA", 200, seed=1)
    doubled = [("TWO", r[1], *[2 * x for x in r[2:7]], *r[7:]) for r in rows]
    both = write_root(spark, {"daily_bars": rows + doubled})
    got = {(r.symbol, r.date): r.predicted_return for r in forecast.pooled_forecast_backtest(spark, both).collect()}
    assert got and all(got["TWO", day] == value for (symbol, day), value in got.items() if symbol == "AAA")


def test_metrics_laws(spark, root):
    for m in forecast.pooled_forecast_metrics(spark, root).collect():
        assert 0 <= m.mae <= m.rmse
        assert m.r2 is None or m.r2 <= 1
        assert 0 <= m.directional_accuracy <= 1


def test_forecast_compounds_and_skips_weekends(spark, root):
    f = forecast.pooled_forward_forecast(spark, root).filter("symbol = 'AAA'").orderBy("step").collect()
    assert [r.step for r in f] == [1, 2, 3, 4, 5]
    assert all(r.date.weekday() < 5 for r in f)
    for a, b in zip(f, f[1:]):
        assert b.predicted_close == pytest.approx(a.predicted_close * (1 + b.predicted_return), rel=1e-12)
        assert b.date > a.date
    hist = forecast.history_with_forecast(spark, root).filter("symbol = 'AAA'")
    kinds = {r.kind: r["count"] for r in hist.groupBy("kind").count().collect()}
    assert kinds == {"history": 30, "forecast": 5}
