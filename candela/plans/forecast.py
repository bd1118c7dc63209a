"""Forecasting jobs: features, splits, and models of next-day returns for all symbols.

Two models are offered, a forest and boosted trees. Each is trained on all
symbols together with inputs that do not depend on a symbol's price level. It
is fitted once for an input and kept in the shared work folder, where the jobs
that need it find it.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.operators import forecast as fc
from candela.operators import models
from candela.operators import risk as rk
from candela.operators.indicators import add_all_indicators
from candela.session import input_fingerprint, run_folder, table_path
from candela.sources.bars import read_clean_bars
from candela.sources.store import commit, read_current

LAGS = 5
HORIZON = 5
HISTORY = 30
TRAINED_SHARE = 0.8       # of the dates
IN_PRICE_UNITS = ("sma_20", "sma_50", "ema_20", "macd", "macd_signal", "macd_hist", "bb_upper", "bb_mid", "bb_lower", "atr_14")


def features_frame(spark: SparkSession, root: str, lags: int = LAGS) -> DataFrame:
    return fc.feature_set(add_all_indicators(read_clean_bars(spark, root)), lags)


def feature_set(spark: SparkSession, root: str, lags: int = LAGS) -> DataFrame:
    return features_frame(spark, root, lags)


def trainable_symbols(spark: SparkSession, root: str, lags: int = LAGS) -> DataFrame:
    """Clean bar and feature row counts per symbol; trainable with at least 60 feature rows."""
    bars = read_clean_bars(spark, root)
    n_bars = bars.groupBy("symbol").agg(F.count("*").alias("n_bars"))
    n_feat = fc.feature_set(add_all_indicators(bars), lags).groupBy("symbol").agg(F.count("*").alias("n_feature_rows"))
    return (n_bars.join(n_feat, "symbol", "left")
            .select("symbol", "n_bars", F.coalesce("n_feature_rows", F.lit(0)).cast("long").alias("n_feature_rows"))
            .withColumn("trainable", F.col("n_feature_rows") >= fc.MIN_TRAIN_ROWS))


def split_frame(spark: SparkSession, root: str, lags: int = LAGS, test_size: float = fc.TEST_SIZE) -> DataFrame:
    return fc.time_split(features_frame(spark, root, lags), test_size)


def time_split(spark: SparkSession, root: str, test_size: float = fc.TEST_SIZE) -> DataFrame:
    return split_frame(spark, root, LAGS, test_size).select("symbol", "date", "row_no", "split")


def walk_forward_folds(spark: SparkSession, root: str) -> DataFrame:
    return fc.walk_forward_folds(split_frame(spark, root)).select("symbol", "fold", "date", "role")


def pooled_rows(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows of all trainable symbols, with price-level inputs relative to the close and the target's date."""
    bars = add_all_indicators(read_clean_bars(spark, root)).withColumn(
        "target_date", F.lead("date").over(Window.partitionBy("symbol").orderBy("date")))
    rows = fc.feature_set(bars, LAGS, keep=("target_date",))
    rows = rows.withColumn("n_rows", F.count("*").over(Window.partitionBy("symbol")))
    return (rows.filter(F.col("n_rows") >= fc.MIN_TRAIN_ROWS).drop("n_rows")
            .withColumns({c: F.try_divide(F.col(c), F.col("close")) for c in IN_PRICE_UNITS}))


def _assembled(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=fc.model_inputs(LAGS), outputCol="features").transform(rows)


def _dates(rows: DataFrame) -> list:
    """Distinct dates in order; as many as the calendar has."""
    return [r.date for r in rows.select("date").distinct().orderBy("date").collect()]


def _trained(spark: SparkSession, root: str, kind: str, fit: bool = True) -> tuple[DataFrame | None, DataFrame, object]:
    """The table of searched settings with the path of the fitted model, all feature rows, and the first test date.

    Without ``fit`` no model of the best setting is grown, and the table may lack
    the path. Each table is written after what it tells of, so a run that stops
    half-way leaves nothing that a later one would take for finished. Without
    training rows there is no table.

    The feature rows take many windows over all bars. They are stored once for an
    input, and whatever scores or rolls rows forward reads them from there.
    """
    source = f"{root.rstrip('/')} {input_fingerprint(spark, f'{root.rstrip('/')}/daily_bars.parquet')}"
    rows_path, path, searched_path = (table_path(spark, name, source)
                                      for name in ("pooled_rows", f"pooled_{kind}", f"searched_{kind}"))
    computed = pooled_rows(spark, root)
    rows = read_current(spark, rows_path, computed.schema)
    with ExitStack() as held:
        if rows is None:
            held.callback(computed.persist().unpersist)
            rows = commit(spark, computed, rows_path)
        days = _dates(rows)
        if not days or int(TRAINED_SHARE * len(days)) == len(days):
            return None, rows, None
        split = days[int(TRAINED_SHARE * len(days))]
        found, searched = read_current(spark, path), read_current(spark, searched_path)
        if found is not None or (searched is not None and not fit):
            return searched if found is None else found, rows, split
        # not from the stored rows: the learners' draws follow the partitions, which reading files would change
        train = _assembled(models.known_before(computed, split)).select("date", "target_date", "target_return", "features")
        with held.pop_all():                               # the learners need the memory of the other rows
            held.callback(train.persist().unpersist)
            known = _dates(train)
        if not known:
            return None, rows, split
        with held.pop_all():                               # a checkpoint keeps the partitions, and so the draws
            train = train.checkpoint()                     # else every task of every fit carries the plan of all windows
            held.callback(train.persist().unpersist)
        if searched is None:
            searched = commit(spark, spark.createDataFrame(models.race(kind, train, known), models.RESULT), searched_path)
        if not fit:
            return searched, rows, split
        folder = run_folder(spark, "models")
        models.fit_best(kind, train, known, [r.asDict() for r in searched.collect()]).save(folder)
    return commit(spark, searched.withColumn("path", F.lit(folder)), path), rows, split


def pooled_model(spark: SparkSession, root: str, kind: str = "forest"):
    """The fitted model (None without training rows), all feature rows, and the first test date."""
    results, rows, split = _trained(spark, root, kind)
    return (None if results is None else models.LOADERS[kind].load(results.first().path)), rows, split


SCORED = "symbol string, date date, close double, actual_close double, target_return double, predicted_return double, predicted_close double"
AHEAD = "symbol string, step int, date date, predicted_return double, predicted_close double"


def _importance(spark: SparkSession, model) -> DataFrame:
    weights = [] if model is None else model.featureImportances.toArray().tolist()
    ranked = sorted(zip(fc.model_inputs(LAGS), weights), key=lambda x: (-x[1], x[0]))
    return spark.createDataFrame([(name, w, i) for i, (name, w) in enumerate(ranked, 1)],
                                 "feature string, importance double, rank int")


def _backtest(spark: SparkSession, root: str, kind: str, out: str | None) -> DataFrame:
    """Writes ``scored``, ``accuracy`` (per symbol) and ``importance`` (ranked inputs) to the new folder ``out``."""
    out = out or run_folder(spark, f"backtest_{kind}")
    model, rows, split = pooled_model(spark, root, kind)
    if model is None:
        scored = spark.createDataFrame([], SCORED)
    else:
        scored = models.predict(model, _assembled(rows.filter(F.col("date") >= F.lit(split)))).select(
            "symbol", "date", "close", F.col("target").alias("actual_close"), "target_return", "predicted_return",
            (F.col("close") * (1 + F.col("predicted_return"))).alias("predicted_close"))
    scored.write.parquet(f"{out}/scored")
    scored = spark.read.schema(SCORED).parquet(f"{out}/scored")
    fc.backtest_metrics(scored).write.parquet(f"{out}/accuracy")
    _importance(spark, model).write.parquet(f"{out}/importance")
    return scored


def pooled_forecast_backtest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Next-day returns of every symbol's later rows, predicted by the forest trained on all earlier ones.

    Accuracy and ranked inputs are written beside the scored rows.
    """
    return _backtest(spark, root, "forest", out)


def pooled_boosting_backtest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The same backtest with boosted trees."""
    return _backtest(spark, root, "boosting", out)


def pooled_settings_race(spark: SparkSession, root: str) -> DataFrame:
    """Every setting tried for the forest and for boosted trees, with its error on later dates and the trees it grew."""
    found = [results for results in (_trained(spark, root, kind, fit=False)[0] for kind in models.LOADERS) if results is not None]
    if not found:
        return spark.createDataFrame([], models.RESULT)
    return found[0].drop("path").unionByName(found[1].drop("path"))


def strategy_returns(scored: DataFrame) -> DataFrame:
    """``strategy, date, daily_return``: following the forecast's sign in every symbol, and holding all of them."""
    day = scored.groupBy("date").agg(F.avg(F.signum("predicted_return") * F.col("target_return")).alias("forecast"),
                                     F.avg("target_return").alias("hold"))
    return day.unpivot("date", ["forecast", "hold"], "strategy", "daily_return").select("strategy", "date", "daily_return")


def strategy_summary(daily: DataFrame) -> DataFrame:
    """Return and risk of each strategy, from its level that starts at 1 and compounds the daily returns."""
    so_far = Window.partitionBy("strategy").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    r = F.col("daily_return")
    daily = daily.withColumn("level", F.product(1 + r).over(so_far))
    peak = F.greatest(F.lit(1.0), F.max("level").over(so_far))
    return daily.withColumn("drawdown", F.col("level") / peak - 1).groupBy("strategy").agg(
        F.count("*").alias("n_days"), (F.max_by("level", "date") - 1).alias("total_return"),
        rk.volatility_expr(r).alias("annualized_volatility"), rk.sharpe_expr(r).alias("sharpe_ratio"),
        rk.sortino_expr(r).alias("sortino_ratio"), F.min("drawdown").alias("max_drawdown"),
        rk.historical_var_expr(r).alias("historical_var"), rk.parametric_var_expr(r).alias("parametric_var"))


def forecast_strategy(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """What following the pooled forecast would have returned, against holding everything, without trading costs.

    Both strategies' daily returns go to the new folder ``out``.
    """
    out = out or run_folder(spark, "forecast_strategy")
    daily = strategy_returns(pooled_forecast_backtest(spark, root))
    daily.write.parquet(out)
    return strategy_summary(spark.read.schema(daily.schema).parquet(out))


def pooled_forecast_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of the pooled forecast for each symbol."""
    return fc.backtest_metrics(pooled_forecast_backtest(spark, root)).select(
        "symbol", "n_test", "rmse", "mae", "r2", "directional_accuracy")


def pooled_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """The forest's inputs by importance."""
    return _importance(spark, pooled_model(spark, root)[0])


def pooled_forward_forecast(spark: SparkSession, root: str, horizon: int = HORIZON, kind: str = "forest") -> DataFrame:
    """Rolls every symbol's last feature row forward; only the close, the return and its lags move."""
    model, rows, _ = pooled_model(spark, root, kind)
    if model is None:
        return spark.createDataFrame([], AHEAD)
    return _rolled(model, rows, horizon)


def _rolled(model, rows: DataFrame, horizon: int) -> DataFrame:
    if not 1 <= horizon <= 10:
        raise ValueError("horizon must be between 1 and 10")
    newest = Window.partitionBy("symbol").orderBy(F.desc("date"))
    now = rows.withColumn("__r", F.row_number().over(newest)).filter("__r = 1").select(
        "symbol", "date", "close", "daily_return", *fc.model_inputs(LAGS))
    for step in range(1, horizon + 1):
        now = models.predict(model, _assembled(now)).drop("features").withColumns({
            "close": F.col("close") * (1 + F.col("predicted_return")), f"return_{step}": F.col("predicted_return")})
        now = now.withColumn(f"close_{step}", F.col("close")).withColumns({
            "return_lag_1": F.col("daily_return"), "daily_return": F.col("predicted_return"),
            **{f"return_lag_{i}": F.col(f"return_lag_{i - 1}") for i in range(2, LAGS + 1)}}).drop("predicted_return")
    steps = F.array(*[F.struct(F.lit(i).alias("step"), F.col(f"return_{i}").alias("predicted_return"),
                               F.col(f"close_{i}").alias("predicted_close")) for i in range(1, horizon + 1)])
    return fc.forecast_dates(now.select("symbol", "date", F.inline(steps))).select(
        "symbol", "step", "date", "predicted_return", "predicted_close")


def history_with_forecast(spark: SparkSession, root: str, history: int = HISTORY, kind: str = "forest") -> DataFrame:
    """Last ``history`` closes and the forecast of every trainable symbol, tagged by kind."""
    model, rows, _ = pooled_model(spark, root, kind)
    ahead = spark.createDataFrame([], AHEAD) if model is None else _rolled(model, rows, HORIZON)
    # every symbol with feature rows has a forecast, so the forecast need not run to tell which
    bars = read_clean_bars(spark, root).join((rows if model else ahead).select("symbol").distinct(), "symbol", "left_semi")
    w = Window.partitionBy("symbol").orderBy(F.col("date").desc())
    hist = (bars.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") <= history)
            .select("symbol", F.lit("history").alias("kind"), "date", "close",
                    F.lit(None).cast("double").alias("predicted_close")))
    return hist.unionByName(ahead.select("symbol", F.lit("forecast").alias("kind"), "date",
                                         F.lit(None).cast("double").alias("close"), "predicted_close"))
