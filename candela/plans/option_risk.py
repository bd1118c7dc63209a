"""Option jobs that need price history: risk of the book, and implied against realized volatility."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.operators import options as opt
from candela.operators import risk as rk
from candela.operators.indicators import rolling_volatility
from candela.plans.valuation import solved_chain
from candela.session import run_folder, shuffle_tasks
from candela.sources.bars import read_clean_bars
from candela.sources.tables import read_table

EQUALLY_NEAR = 1e-9
PART = 4096              # contracts that one call revalues
GAINS = pa.schema([("symbol", pa.string()), ("date", pa.date32()), ("pnl", pa.float64())])


def _revalue(contracts: pa.Table, dates: pa.Table) -> pa.Table:
    """``symbol, date, pnl`` of some contracts of one symbol, for each of its dates."""
    if not contracts.num_rows or not dates.num_rows:
        return GAINS.empty_table()
    held = {c: contracts[c].to_numpy() for c in ("spot", "strike", "days", "rate", "sigma", "div_yield", "option_type", "value")}
    moved = opt.summed_prices(held["spot"], held["strike"], held["days"] / opt.DAYS_PER_YEAR, held["rate"], held["sigma"],
                              held["div_yield"], held["option_type"] == "call", dates["daily_return"].to_numpy())
    return pa.table([dates["symbol"], dates["date"], pa.array(moved - held["value"].sum())], schema=GAINS)


def scenario_gains(book: DataFrame, returns: DataFrame) -> DataFrame:
    """``symbol, date, pnl``: what priced contracts gain if their underlying repeats the return of each past date.

    A symbol's contracts are dealt into parts of about ``PART`` and each part
    meets all of its dates, so that a busy underlying keeps many tasks at work.
    """
    tasks, keys = shuffle_tasks(book.sparkSession), ("symbol", "part")
    parts = book.groupBy("symbol").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    held = book.join(parts, "symbol").withColumn("part", F.pmod(F.xxhash64("contract_id"), F.col("parts")).cast("int"))
    dates = returns.select("symbol", "date", "daily_return").join(parts, "symbol").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    gains = held.drop("parts", "contract_id").repartition(tasks, *keys).groupBy(*keys).cogroup(
        dates.drop("parts").repartition(tasks, *keys).groupBy(*keys)).applyInArrow(_revalue, "symbol string, date date, pnl double")
    return gains.groupBy("symbol", "date").agg(F.sum("pnl").alias("pnl"))


def _losses(scenarios: DataFrame, *by: str) -> DataFrame:
    pnl = F.col("pnl")
    return scenarios.groupBy(*by).agg(
        F.count(pnl).alias("n_scenarios"), rk.historical_var_expr(pnl).alias("historical_var"), F.min(pnl).alias("worst_pnl"),
        F.min_by("date", F.struct("pnl", "date")).alias("worst_date"))


def option_book_var(spark: SparkSession, root: str, benchmark: str = rk.BENCHMARK) -> DataFrame:
    """What the option book could lose in a day, by full revaluation, for each underlying and as a whole.

    Every contract counts as one long unit. The whole book's scenarios are the
    dates of the benchmark; underlyings without a return that day don't move.
    """
    folder = run_folder(spark, "option_book_var")
    # priced once and stored: a filter on the price would otherwise repeat its whole formula in every use
    priced = opt.with_price(read_table(spark, root, "option_book").filter(F.col("days") > 0)).select(
        "contract_id", "symbol", "spot", "strike", "days", "rate", "sigma", "div_yield", "option_type", F.col("price").alias("value"))
    priced.write.parquet(f"{folder}/book")
    book = spark.read.schema(priced.schema).parquet(f"{folder}/book").filter(F.col("value").isNotNull())
    # a fall to nothing is a data fault, not a scenario
    returns = rk.returns(read_clean_bars(spark, root, keep=("close",))).filter(F.col("daily_return") > -1)
    gains = scenario_gains(book, returns)
    gains.write.parquet(f"{folder}/gains")
    gains = spark.read.schema(gains.schema).parquet(f"{folder}/gains")
    size = F.count("*").alias("n_contracts"), F.coalesce(F.sum("value"), F.lit(0.0)).alias("value")
    single = book.groupBy("symbol").agg(*size).join(_losses(gains, "symbol"), "symbol", "left").select(
        F.lit("underlying").alias("level"), "*")
    days = rk.benchmark_series(returns, benchmark).select("date")
    whole = days.join(gains.groupBy("date").agg(F.sum("pnl").alias("pnl")), "date", "left").fillna(0.0, ["pnl"])
    total = book.agg(*size).withColumn("one", F.lit(1)).join(_losses(whole.withColumn("one", F.lit(1)), "one"), "one", "left").drop("one")
    return (single.unionByName(total.select(F.lit("book").alias("level"), F.lit(None).cast("string").alias("symbol"), "*"))
            .withColumn("n_scenarios", F.coalesce("n_scenarios", F.lit(0)).cast("bigint")))


def implied_volatility_curve(spark: SparkSession, root: str) -> DataFrame:
    """At-the-money implied volatility of every underlying by expiry, against the volatility that its bars show."""
    chain = solved_chain(spark, root).filter(F.col("iv").isNotNull()).withColumn(
        "gap", F.abs(F.col("strike") - F.col("underlying_price")))
    one_expiry = Window.partitionBy("symbol", "quote_date", "expiry")
    curve = (chain.withColumn("least", F.min("gap").over(one_expiry)).filter(F.col("gap") - F.col("least") < EQUALLY_NEAR)
             .groupBy("symbol", "quote_date", "expiry").agg(F.count("*").alias("n_quotes"), F.avg("iv").alias("atm_iv")))
    bars = rolling_volatility(read_clean_bars(spark, root, keep=("close",))).select("symbol", "date", "volatility_20")
    known = (read_table(spark, root, "option_chain_quotes").select("symbol", "quote_date").distinct().join(bars, "symbol")
             .filter(F.col("date") <= F.col("quote_date")).groupBy("symbol", "quote_date")
             .agg(F.max_by("volatility_20", "date").alias("realized_volatility")))
    return curve.join(known, ["symbol", "quote_date"], "left").select(
        "symbol", "quote_date", "expiry", F.datediff("expiry", "quote_date").alias("days"), "n_quotes", "atm_iv",
        "realized_volatility", (F.col("atm_iv") - F.col("realized_volatility")).alias("premium"))
