-- Daily OHLCV on the UTC trade date from distinct, priced ticks.
WITH t AS (
    SELECT * FROM trade_ticks QUALIFY row_number() OVER (PARTITION BY tick_id ORDER BY recv_ts) = 1
)
SELECT symbol, CAST(timezone('UTC', ts) AS DATE) AS date,
       first(price ORDER BY ts, tick_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, tick_id) AS close,
       CAST(sum(coalesce(qty, 0)) AS DOUBLE) AS volume, count(*) AS trades
FROM t WHERE price IS NOT NULL
GROUP BY symbol, CAST(timezone('UTC', ts) AS DATE)
