-- Monday-labelled weekly bars from clean daily bars.
WITH clean AS (
    SELECT symbol, date, open, high, low, close, volume
    FROM daily_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC) = 1
        AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
        AND volume IS NOT NULL
)
SELECT symbol, CAST(date_trunc('week', date) AS DATE) AS week,
       arg_min(open, date) AS open, max(high) AS high, min(low) AS low, arg_max(close, date) AS close,
       sum(volume) AS volume, count(*) AS bars
FROM clean GROUP BY symbol, week
