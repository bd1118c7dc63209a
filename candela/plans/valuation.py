"""Option and futures valuation jobs over contract and quote tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions.calendar import utc_date
from candela.functions.shipping import ensure_package_on_workers
from candela.operators import futures as fut
from candela.operators import options as opt
from candela.operators import snapshots
from candela.operators.indicators import add_all_indicators
from candela.session import table_path
from candela.sources.bars import read_clean_bars
from candela.sources.store import commit, upsert
from candela.sources.tables import read_table

ATM_DAYS = 30
ATM_RATE = 0.065
ATM_FALLBACK_VOL = 0.25
ATM_VOL_FLOOR = 0.05
ATM_VOL_CAP = 1.0
CHAIN_RATE = 0.065


def option_book_prices(spark: SparkSession, root: str) -> DataFrame:
    return opt.with_price(read_table(spark, root, "option_book")).select("contract_id", "is_call", "t_years", "price")


def option_book_greeks(spark: SparkSession, root: str) -> DataFrame:
    return opt.with_greeks(read_table(spark, root, "option_book")).select(
        "contract_id", "delta", "gamma", "vega", "theta", "rho")


def valuation_frame(book: DataFrame) -> DataFrame:
    """Price, Greeks and the gap to the observed premium for every contract."""
    df = opt.with_valuation(book)
    return df.select("contract_id", "symbol", "is_call", "price", "delta", "gamma", "vega", "theta", "rho",
                     "market_price", (F.col("market_price") - F.col("price")).alias("diff"))


def write_valuations(spark: SparkSession, valuations: DataFrame, path: str) -> DataFrame:
    """Merge valuations into the table at ``path``: a revalued contract replaces its old row."""
    return upsert(spark, valuations, path, key=["contract_id"])


def option_book_valuation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Revalue the whole book and merge it into the valuation table at ``out`` (default: under the work dir).

    Returns the contracts of this book; the table also keeps those that have left it.
    """
    book = read_table(spark, root, "option_book")
    out = out or table_path(spark, "option_book_valuation", root)
    return write_valuations(spark, valuation_frame(book), out).join(book.select("contract_id"), "contract_id", "left_semi")


def option_chain_greeks(spark: SparkSession, root: str, rate: float = CHAIN_RATE) -> DataFrame:
    """Price and Greeks of every listed quote at its vendor's volatility, comparable with the book's."""
    quotes = read_table(spark, root, "option_chain_quotes")
    book = quotes.select(
        "quote_id", "symbol", "contract_code", "quote_date", "option_type", F.col("underlying_price").alias("spot"),
        "strike", F.datediff("expiry", "quote_date").alias("days"), F.lit(rate).alias("rate"),
        F.col("implied_volatility").alias("sigma"), F.lit(0.0).alias("div_yield"))
    known = F.col("spot").isNotNull() & F.col("sigma").isNotNull()
    return opt.with_valuation(book).select(
        "quote_id", "symbol", "contract_code", "quote_date", "is_call",
        *[F.when(known, F.col(c)).alias(c) for c in ("price", "delta", "gamma", "vega", "theta", "rho")])


def option_payoff_grid(spark: SparkSession, root: str, points: int = 100) -> DataFrame:
    priced = opt.with_price(read_table(spark, root, "option_book"))
    return opt.payoff_grid(priced, points)


def solved_chain(spark: SparkSession, root: str, rate: float = CHAIN_RATE) -> DataFrame:
    """All chain quotes with the volatility ``iv`` implied by their last price (no dividend)."""
    ensure_package_on_workers(spark)
    t = F.datediff(F.col("expiry"), F.col("quote_date")).cast("double") / F.lit(opt.DAYS_PER_YEAR)
    return read_table(spark, root, "option_chain_quotes").withColumn("iv", opt.implied_volatility(
        F.col("last_price"), F.col("underlying_price"), F.col("strike"), t, F.lit(rate), F.lit(0.0),
        opt.is_call(F.col("option_type"))))


def chain_implied_volatility(spark: SparkSession, root: str, rate: float = CHAIN_RATE) -> DataFrame:
    """Implied volatility of every chain quote, beside the vendor's."""
    return solved_chain(spark, root, rate).select(
        "quote_id", "symbol", "contract_code", "quote_date", F.col("implied_volatility").alias("vendor_iv"), "iv")


def atm_option_marks(spark: SparkSession, root: str) -> DataFrame:
    """A 30-day at-the-money call and put per symbol from its last close and volatility."""
    snap = snapshots.latest_snapshot(add_all_indicators(read_clean_bars(spark, root)))
    sigma = F.least(F.greatest(F.coalesce(F.when(F.col("volatility_20") != 0, F.col("volatility_20")),
                                          F.lit(ATM_FALLBACK_VOL)), F.lit(ATM_VOL_FLOOR)), F.lit(ATM_VOL_CAP))
    book = snap.select(
        "symbol", F.col("last_close").alias("spot"), F.bround(F.col("last_close"), 0).alias("strike"),
        F.lit(ATM_DAYS).alias("days"), F.lit(ATM_RATE).alias("rate"), sigma.alias("sigma"),
        F.lit(0.0).alias("div_yield"),
        F.explode(F.array(F.lit("call"), F.lit("put"))).alias("option_type"))
    return opt.with_valuation(book).select(
        "symbol", "option_type", "spot", "strike", "sigma", "price", "delta", "gamma", "vega", "theta", "rho")


def option_chain(spark: SparkSession, root: str, symbols: list[str] | None = None, expiry: str | None = None,
                 quote_date: str | None = None) -> DataFrame:
    """Chain of ``symbols`` (default: all) for one expiry on one quote date.

    quote_date defaults to the latest in the table. expiry defaults to each
    underlying's nearest expiry on or after that date, the front month.
    """
    q = read_table(spark, root, "option_chain_quotes")
    if symbols is not None:
        q = q.filter(F.col("symbol").isin(list(symbols)))
    if quote_date is None:
        latest = read_table(spark, root, "option_chain_quotes").select(F.max("quote_date")).scalar()
        q = q.filter(F.col("quote_date") == latest)
    else:
        q = q.filter(F.col("quote_date") == F.to_date(F.lit(quote_date)))
    if expiry is None:
        live = q.filter(F.col("expiry") >= F.col("quote_date"))
        front = live.groupBy("symbol").agg(F.min("expiry").alias("expiry"))
        q = live.join(front, ["symbol", "expiry"], "left_semi")
    else:
        q = q.filter(F.col("expiry") == F.to_date(F.lit(expiry)))
    return q.select("quote_id", "symbol", "expiry", "option_type", "strike", "last_price", "bid", "ask",
                    "implied_volatility", "volume", "open_interest")


def option_expirations(spark: SparkSession, root: str) -> DataFrame:
    q = read_table(spark, root, "option_chain_quotes")
    return q.groupBy("symbol", "expiry").agg(F.count("*").alias("n_quotes"),
                                             F.max("quote_date").alias("last_quote_date"))


def _distinct_quotes(spark: SparkSession, root: str) -> DataFrame:
    """One row per quote_id (repeated rows are exact copies)."""
    return read_table(spark, root, "futures_quotes").dropDuplicates(["quote_id"])


def futures_basis(spark: SparkSession, root: str) -> DataFrame:
    return fut.with_basis(_distinct_quotes(spark, root)).select(
        "quote_id", "contract_code", "basis", "basis_pct", "state")


def futures_fair_value(spark: SparkSession, root: str) -> DataFrame:
    return fut.with_fair_value(_distinct_quotes(spark, root)).select("quote_id", "fair_value")


def futures_mispricing(spark: SparkSession, root: str) -> DataFrame:
    return fut.with_mispricing(_distinct_quotes(spark, root)).select(
        "quote_id", "fair_value", "observed", "mispricing", "mispricing_pct")


def futures_basis_report_frame(spark: SparkSession, root: str) -> DataFrame:
    """Latest quote per contract (by quote_ts, then quote_id) with basis and carry check.

    ``max_by`` is a partial aggregate, so the hot contracts are reduced on
    the map side before the shuffle on ``contract_code``.
    """
    q = read_table(spark, root, "futures_quotes")
    cols = ["quote_id", "symbol", "quote_ts", "spot", "futures", "rate", "div_yield", "days"]
    latest = (q.groupBy("contract_code")
              .agg(F.max_by(F.struct(*cols), F.struct("quote_ts", "quote_id")).alias("q"))
              .select("contract_code", "q.*"))
    df = fut.with_mispricing(fut.with_basis(latest))
    labels = read_table(spark, root, "instruments").select("symbol", "label")
    return df.join(labels, "symbol", "left").select(
        "contract_code", "symbol", "label", "quote_ts", "spot", "futures", "basis", "basis_pct", "state",
        "fair_value", "mispricing", "mispricing_pct")


def futures_basis_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The report, replacing the table at ``out`` (default: under the work dir)."""
    df = futures_basis_report_frame(spark, root)
    out = out or table_path(spark, "futures_basis_report", root)
    return commit(spark, df, out)


def futures_term_structure(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """The futures curve of every symbol on ``as_of`` (default: the UTC date of the latest quote)."""
    q = read_table(spark, root, "futures_quotes")
    as_of = as_of or q.agg(utc_date(F.max("quote_ts"))).first()[0]
    return fut.term_structure(q, as_of).select(
        "symbol", "contract_code", "position", "expiry", "quote_ts", "spot", "futures", "basis_pct", "state",
        "implied_carry", "spread_to_next")
