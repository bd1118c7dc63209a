-- Clean bars of every symbol over the 24 months ending 2024-12-31.
WITH clean AS (
    SELECT symbol, date, open, high, low, close, volume
    FROM daily_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC) = 1
        AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
        AND volume IS NOT NULL
)
SELECT symbol, date, open, high, low, close, volume FROM clean
WHERE date > DATE '2024-12-31' - INTERVAL 24 MONTH AND date <= DATE '2024-12-31'
