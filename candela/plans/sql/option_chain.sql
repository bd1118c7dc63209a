-- Latest quote date; each underlying's nearest expiry on or after it.
WITH q AS (
    SELECT * FROM option_chain_quotes
    WHERE quote_date = (SELECT max(quote_date) FROM option_chain_quotes) AND expiry >= quote_date
),
front AS (SELECT symbol, min(expiry) AS expiry FROM q GROUP BY symbol)
SELECT q.quote_id, q.symbol, q.expiry, q.option_type, q.strike, q.last_price, q.bid, q.ask,
       q.implied_volatility, q.volume, q.open_interest
FROM q JOIN front f ON f.symbol = q.symbol AND f.expiry = q.expiry
