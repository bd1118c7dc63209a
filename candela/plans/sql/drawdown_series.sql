-- Growth over the first close and drawdown from the running peak of growth.
WITH clean AS (
    SELECT symbol, date, open, high, low, close, volume
    FROM daily_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC) = 1
        AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
        AND volume IS NOT NULL
),
g AS (
    SELECT symbol, date,
           close / nullif(first_value(close) OVER (PARTITION BY symbol ORDER BY date), 0) AS growth
    FROM clean
)
SELECT symbol, date, growth,
       growth / nullif(max(growth) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) - 1 AS drawdown
FROM g
