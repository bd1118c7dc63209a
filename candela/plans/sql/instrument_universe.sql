-- First eight futures by ordinal, less those without clean bars.
WITH clean AS (
    SELECT symbol, date, open, high, low, close, volume
    FROM daily_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC) = 1
        AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
        AND volume IS NOT NULL
),
top AS (
    SELECT symbol, label, ordinal, CAST(row_number() OVER (ORDER BY ordinal, symbol) AS INTEGER) AS position
    FROM instruments WHERE asset_class = 'future'
    ORDER BY ordinal, symbol LIMIT 8
)
SELECT t.symbol, t.label, t.ordinal, t.position, count(*) AS n_bars
FROM top t JOIN clean c ON c.symbol = t.symbol
GROUP BY t.symbol, t.label, t.ordinal, t.position
