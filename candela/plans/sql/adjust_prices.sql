-- OHLC scaled by adj_close / close.
WITH clean AS (
    SELECT symbol, date, open, high, low, close, adj_close, volume
    FROM daily_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC) = 1
        AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
        AND volume IS NOT NULL
),
f AS (SELECT *, adj_close / nullif(close, 0) AS factor FROM clean)
SELECT symbol, date, factor, open * factor AS open, high * factor AS high, low * factor AS low,
       close * factor AS close, volume
FROM f
