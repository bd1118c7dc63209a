-- The bar store: latest download per (symbol, date), kept only when OHLCV are all present.
WITH latest AS (
    SELECT * FROM daily_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC) = 1
)
SELECT symbol, date, open, high, low, close, adj_close, volume, fetched_at
FROM latest
WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
