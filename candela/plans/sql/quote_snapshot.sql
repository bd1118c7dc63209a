-- Last day's quote per symbol from ticks, with the previous day's close and market cap.
WITH t AS (
    SELECT * FROM trade_ticks QUALIFY row_number() OVER (PARTITION BY tick_id ORDER BY recv_ts) = 1
),
d AS (
    SELECT symbol, CAST(timezone('UTC', ts) AS DATE) AS date,
           last(price ORDER BY ts, tick_id) AS close, max(price) AS high, min(price) AS low,
           CAST(sum(coalesce(qty, 0)) AS DOUBLE) AS volume
    FROM t WHERE price IS NOT NULL
    GROUP BY symbol, CAST(timezone('UTC', ts) AS DATE)
),
q AS (
    SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS prev FROM d
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC) = 1
)
SELECT q.symbol, q.date, q.close AS last_price, q.prev AS previous_close, q.high AS day_high, q.low AS day_low,
       q.volume, q.close * i.shares AS market_cap
FROM q LEFT JOIN instruments i ON i.symbol = q.symbol
