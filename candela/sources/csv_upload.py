"""Uploaded OHLCV CSV files, delivered as one row per text line.

Headers are loose: any case, stray spaces, any column order, optional
columns. Each file is parsed against its own header, all files at once:
the header row of every file is normalised, joined back to that file's
lines by ``file_name``, and every field is bound by position to its
header name. Nothing here collects a file to the driver.

Fields may stand in double quotes, and then hold commas; a doubled quote inside
them is one quote. A quoted field cannot run on to the next line.

Outcomes per line: a typed bar; dropped (empty line, or a price missing);
or quarantined with a reason (a date or number that does not parse, or a quote
that does not close). A file
whose header lacks a required price column yields no bars and is rejected,
naming the missing columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REQUIRED = ("Open", "High", "Low", "Close")
NUMERIC = {"Open": "open", "High": "high", "Low": "low", "Close": "close", "Volume": "volume",
           "Adj Close": "adj_close"}
KNOWN = set(NUMERIC) | {"Date", "Symbol", "Ticker"}
DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy", "yyyy-MM-dd '00:00:00'")
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+|[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?)([eE][+-]?[0-9]+)?$"
# a comma and its field, in quotes or without
FIELD = r',(\s*+"[^"]*+(?:""[^"]*+)*+"\s*+(?=,|$)|(?!\s*+")[^,]*+)'
BAD_QUOTES = "unbalanced quotes"
NULL_TOKENS = ("", "nan", "null")


def _is_letter(c: Column) -> Column:
    return c.rlike(r"^\p{L}$")


def title_case(name: Column) -> Column:
    """Python's ``str.title``: a letter is upper-cased after a non-letter, lower-cased after a letter."""
    chars = F.split(name, "")
    # lambda index i is 0-based; element_at is 1-based, so element_at(chars, i) is the previous char
    fixed = F.transform(chars, lambda c, i: F.when(
        (i == 0) | ~_is_letter(F.element_at(chars, i)), F.upper(c)).otherwise(F.lower(c)))
    return F.array_join(fixed, "")


def null_if_blank(text: Column) -> Column:
    """Trimmed text, NULL for empty, 'NaN' or 'null' in any case."""
    t = F.trim(text)
    return F.when(F.lower(t).isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(t)


def split_fields(line: Column) -> Column:
    """Fields of a CSV line; NULL where a quote does not close."""
    whole = F.concat(F.lit(","), line)
    fields = F.transform(F.regexp_extract_all(whole, F.lit(FIELD), F.lit(1)), lambda f: F.when(
        F.trim(f).startswith('"'), F.replace(F.regexp_extract(f, r'(?s)"(.*)"', 1), F.lit('""'), F.lit('"'))).otherwise(f))
    return (F.when(~line.contains('"'), F.split(line, ","))
            .when(whole.rlike(f"^(?:{FIELD})++$"), fields))


def headers(lines: DataFrame) -> DataFrame:
    """``(file_name, names)``: each file's normalised header names in column order."""
    return (lines.filter(F.col("line_no") == 1)
            .select("file_name", F.transform(F.coalesce(split_fields(F.col("line")), F.split("line", ",")),
                                             lambda h: title_case(F.trim(h))).alias("names")))


def missing_columns() -> Column:
    """Required price columns that a header's ``names`` lack."""
    return F.filter(F.array(*[F.lit(c) for c in REQUIRED]), lambda c: ~F.array_contains(F.col("names"), c))


def rejected_files(hdr: DataFrame) -> DataFrame:
    """Files lacking a required price column, with the missing names."""
    return (hdr.select("file_name", missing_columns().alias("missing"))
            .filter(F.size("missing") > 0)
            .select("file_name", "missing",
                    F.concat(F.lit("missing required column(s): "), F.array_join("missing", ", ")).alias("reason")))


def _field(name: str) -> Column:
    """Text of the field under header ``name`` (NULL when the file has no such column)."""
    pos = F.array_position(F.col("names"), F.lit(name))
    return F.when(pos > 0, null_if_blank(F.try_element_at(F.col("fields"), pos.cast("int"))))


def _has(name: str) -> Column:
    return F.array_contains(F.col("names"), F.lit(name))


def symbol_from_file_name(file_name: Column) -> Column:
    """Ticker from ``<ticker>_...csv``: upper-cased, '-' read as '='."""
    return F.translate(F.upper(F.substring_index(file_name, "_", 1)), "-", "=")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every non-empty data line of an accepted file, bound to its header, with parse flags.

    Columns: file_name, line_no, line, symbol, date, open, high, low, close,
    volume, adj_close, extra, bad (array of reasons, empty when clean).
    """
    hdr = headers(lines)
    accepted = hdr.filter(F.size(missing_columns()) == 0)
    data = (lines.filter((F.col("line_no") > 1) & (F.trim(F.col("line")) != ""))
            .join(accepted, "file_name")
            .withColumn("fields", split_fields(F.col("line"))))
    texts = {col: _field(h) for h, col in NUMERIC.items()}
    date_text = _field("Date")
    parsed_date = F.coalesce(*[F.to_date(F.try_to_timestamp(date_text, F.lit(fmt))) for fmt in DATE_FORMATS])
    # a cast alone would also take "1d", "2f" and "Infinity"
    values = {col: F.when(F.col(f"__t_{col}").rlike(NUMBER), F.replace(F.col(f"__t_{col}"), F.lit(",")).try_cast("double"))
              for col in NUMERIC.values()}
    df = data.withColumns({f"__t_{c}": t for c, t in texts.items()}).withColumn("__t_date", date_text)
    bad = F.filter(F.array(
        F.when(F.col("fields").isNull(), F.lit(BAD_QUOTES)),
        F.when(F.col("__t_date").isNotNull() & F.col("date").isNull(), F.lit("unparseable date")),
        *[F.when(F.col(f"__t_{c}").isNotNull() & F.col(c).isNull(), F.lit(f"unparseable {c}"))
          for c in NUMERIC.values()]), lambda x: x.isNotNull())
    sym = F.upper(F.coalesce(_field("Symbol"), _field("Ticker")))
    # of columns with the same header, the first counts; columns without one are left out
    extra_keys = F.array_distinct(F.filter(F.col("names"), lambda n: ~n.isin(*KNOWN) & (n != "")))
    extra = F.map_from_arrays(extra_keys, F.transform(extra_keys, lambda n: null_if_blank(
        F.try_element_at(F.col("fields"), F.array_position(F.col("names"), n).cast("int")))))
    df = df.withColumns({"date": parsed_date, **values})
    return df.select(
        "file_name", "line_no", "line",
        F.coalesce(sym, symbol_from_file_name(F.col("file_name"))).alias("symbol"),
        "date", "open", "high", "low", "close",
        F.when(_has("Volume"), F.col("volume")).otherwise(F.lit(0.0)).alias("volume"),
        "adj_close", extra.alias("extra"), bad.alias("bad"))


def outcomes(lines: DataFrame) -> DataFrame:
    """Parsed lines that count, each with its ``reason`` for quarantine (NULL: a typed bar with all four prices)."""
    reason = F.when(F.size("bad") > 0, F.array_join("bad", "; "))
    parsed = parse_lines(lines).withColumn("reason", reason).drop("bad")
    whole = F.lit(True)
    for price in ("open", "high", "low", "close"):
        whole &= F.col(price).isNotNull()
    return parsed.filter(F.col("reason").isNotNull() | whole).withColumn(
        "line", F.when(F.col("reason").isNotNull(), F.col("line")))


def load_ohlcv_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(bars, quarantined, rejected)`` from uploaded CSV lines, for use without storing them.

    bars: one row per parsed line with all four prices; quarantined:
    ``(file_name, line_no, line, reason)``; rejected: ``(file_name, missing, reason)``.
    """
    parsed = outcomes(lines)
    quarantined = parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return parsed.filter(F.col("reason").isNull()).drop("line", "reason"), quarantined, rejected_files(headers(lines))
