-- Each symbol's return paired with the benchmark's return on the same date.
WITH clean AS (
    SELECT symbol, date, open, high, low, close, volume
    FROM daily_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC) = 1
        AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
        AND volume IS NOT NULL
),
rets AS (
    SELECT symbol, date, close,
           close / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY date), 0) - 1 AS r
    FROM clean
)
SELECT a.symbol, a.date, a.r AS asset_return, b.r AS benchmark_return
FROM rets a JOIN rets b ON b.symbol = '^BRDX' AND a.date = b.date
WHERE a.r IS NOT NULL AND b.r IS NOT NULL
