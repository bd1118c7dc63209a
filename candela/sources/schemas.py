"""Declared schemas of the raw market tables.

Tables are read with these schemas, so a retyped column fails at the scan;
``read_table`` checks that no column is missing.
"""

from pyspark.sql import types as T

INSTRUMENTS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("asset_class", T.StringType()),
    T.StructField("ordinal", T.LongType()),
    T.StructField("shares", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("listed_on", T.DateType()),
])

DAILY_BARS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampType()),
])

TRADE_TICKS = T.StructType([
    T.StructField("tick_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("recv_ts", T.TimestampType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("qty", T.LongType()),
    T.StructField("venue", T.StringType()),
])

UPLOAD_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

VENDOR_WIDE = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("tickers", T.ArrayType(T.StringType())),
    T.StructField("open", T.ArrayType(T.DoubleType())),
    T.StructField("high", T.ArrayType(T.DoubleType())),
    T.StructField("low", T.ArrayType(T.DoubleType())),
    T.StructField("close", T.ArrayType(T.DoubleType())),
    T.StructField("volume", T.ArrayType(T.DoubleType())),
])

OPTION_CHAIN_QUOTES = T.StructType([
    T.StructField("quote_id", T.LongType()),
    T.StructField("contract_code", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("quote_date", T.DateType()),
    T.StructField("underlying_price", T.DoubleType()),
    T.StructField("expiry", T.DateType()),
    T.StructField("option_type", T.StringType()),
    T.StructField("strike", T.DoubleType()),
    T.StructField("last_price", T.DoubleType()),
    T.StructField("bid", T.DoubleType()),
    T.StructField("ask", T.DoubleType()),
    T.StructField("implied_volatility", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("open_interest", T.LongType()),
])

OPTION_BOOK = T.StructType([
    T.StructField("contract_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("option_type", T.StringType()),
    T.StructField("spot", T.DoubleType()),
    T.StructField("strike", T.DoubleType()),
    T.StructField("days", T.IntegerType()),
    T.StructField("rate", T.DoubleType()),
    T.StructField("sigma", T.DoubleType()),
    T.StructField("div_yield", T.DoubleType()),
    T.StructField("market_price", T.DoubleType()),
    T.StructField("booked_at", T.TimestampType()),
])

FUTURES_QUOTES = T.StructType([
    T.StructField("quote_id", T.LongType()),
    T.StructField("contract_code", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("spot", T.DoubleType()),
    T.StructField("futures", T.DoubleType()),
    T.StructField("rate", T.DoubleType()),
    T.StructField("div_yield", T.DoubleType()),
    T.StructField("days", T.IntegerType()),
    T.StructField("quote_ts", T.TimestampType()),
])

BY_NAME = {
    "instruments": INSTRUMENTS,
    "daily_bars": DAILY_BARS,
    "trade_ticks": TRADE_TICKS,
    "upload_lines": UPLOAD_LINES,
    "vendor_wide": VENDOR_WIDE,
    "option_chain_quotes": OPTION_CHAIN_QUOTES,
    "option_book": OPTION_BOOK,
    "futures_quotes": FUTURES_QUOTES,
}
