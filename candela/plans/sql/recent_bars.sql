-- The newest ten clean bars per symbol.
WITH clean AS (
    SELECT symbol, date, open, high, low, close, volume
    FROM daily_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC) = 1
        AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
        AND volume IS NOT NULL
)
SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS INTEGER) AS recency,
       date, open, high, low, close, volume
FROM clean
QUALIFY recency <= 10
