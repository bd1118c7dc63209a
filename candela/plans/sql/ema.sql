-- Recursive EMA of close, span 20, as the plain recurrence.
WITH RECURSIVE clean AS (
    SELECT symbol, date, open, high, low, close, volume
    FROM daily_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC) = 1
        AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
        AND volume IS NOT NULL
),
s AS (
    SELECT symbol, date, high, low, close,
           row_number() OVER (PARTITION BY symbol ORDER BY date) AS i,
           close - lag(close) OVER (PARTITION BY symbol ORDER BY date) AS mv,
           lag(close) OVER (PARTITION BY symbol ORDER BY date) AS prev
    FROM clean
),
e(symbol, i, date, ema) AS (
    SELECT symbol, i, date, close FROM s WHERE i = 1
    UNION ALL
    SELECT s.symbol, s.i, s.date, (1 - 2 / 21e0) * e.ema + (2 / 21e0) * s.close
    FROM e JOIN s ON s.symbol = e.symbol AND s.i = e.i + 1
)
SELECT symbol, date, ema FROM e
