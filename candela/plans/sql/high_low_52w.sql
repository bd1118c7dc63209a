-- Highest and lowest close of the last 252 bars.
WITH clean AS (
    SELECT symbol, date, open, high, low, close, volume
    FROM daily_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC) = 1
        AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
        AND volume IS NOT NULL
),
last AS (
    SELECT symbol, close FROM clean
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC) <= 252
)
SELECT symbol, count(*) AS n_bars, max(close) AS high_52w, min(close) AS low_52w FROM last GROUP BY symbol
