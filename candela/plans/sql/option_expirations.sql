-- Listed expiries per underlying with quote counts.
SELECT symbol, expiry, count(*) AS n_quotes, max(quote_date) AS last_quote_date
FROM option_chain_quotes GROUP BY symbol, expiry
