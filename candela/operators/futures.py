"""Futures basis, cost-of-carry checks and term structure over a quote table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.calendar import utc_date

DAYS_PER_YEAR = 365.0


def with_basis(quotes: DataFrame) -> DataFrame:
    """basis = futures - spot; basis_pct its fraction of spot; state by exact sign."""
    present = F.col("spot").isNotNull() & F.col("futures").isNotNull()
    basis = F.col("futures") - F.col("spot")
    state = (F.when(basis > 0, F.lit("Contango")).when(basis < 0, F.lit("Backwardation"))
             .otherwise(F.lit("Flat")))
    return quotes.withColumns({
        "basis": F.when(present, basis),
        "basis_pct": F.when(present, F.try_divide(basis, F.col("spot"))),
        "state": F.when(present, state),
    })


def with_fair_value(quotes: DataFrame) -> DataFrame:
    """Cost-of-carry value ``spot * exp((rate - q) * days/365)``; no guard on days."""
    carry = (F.col("rate") - F.col("div_yield")) * F.col("days").cast("double") / F.lit(DAYS_PER_YEAR)
    return quotes.withColumn("fair_value", F.col("spot") * F.exp(carry))


def with_mispricing(quotes: DataFrame) -> DataFrame:
    df = with_fair_value(quotes)
    return df.withColumns({
        "observed": F.col("futures"),
        "mispricing": F.col("futures") - F.col("fair_value"),
    }).withColumn("mispricing_pct", F.try_divide(F.col("mispricing"), F.col("fair_value")))


def term_structure(quotes: DataFrame, as_of) -> DataFrame:
    """The latest usable quote of every contract still open on the date ``as_of``, by expiry within its symbol.

    ``implied_carry`` is the rate less yield at which the quote would be fair.
    """
    usable = ((utc_date(F.col("quote_ts")) <= F.lit(as_of).cast("date"))
              & F.col("spot").isNotNull() & F.col("futures").isNotNull())
    curve = Window.partitionBy("symbol").orderBy("expiry", "contract_code")
    latest = (quotes.filter(usable).groupBy("symbol", "contract_code")
              .agg(F.max_by(F.struct("quote_ts", "spot", "futures", "days"), F.struct("quote_ts", "quote_id")).alias("q"))
              .select("symbol", "contract_code", "q.*")
              .withColumn("expiry", F.date_add(utc_date(F.col("quote_ts")), F.col("days")))
              .filter(F.col("expiry") >= F.lit(as_of).cast("date")))
    positive = (F.col("days") > 0) & (F.col("spot") > 0) & (F.col("futures") > 0)
    return with_basis(latest).withColumns({
        "position": F.row_number().over(curve),
        "implied_carry": F.when(positive, F.ln(F.col("futures") / F.col("spot")) * DAYS_PER_YEAR / F.col("days")),
        "spread_to_next": F.lead("futures").over(curve) - F.col("futures"),
    })
