-- Bollinger bands (20 bars, 2 sample deviations).
WITH clean AS (
    SELECT symbol, date, open, high, low, close, volume
    FROM daily_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC) = 1
        AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
        AND volume IS NOT NULL
),
b AS (
    SELECT symbol, date,
           CASE WHEN row_number() OVER w >= 20 THEN avg(close) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS mid,
           CASE WHEN row_number() OVER w >= 20 THEN stddev_samp(close) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS sd
    FROM clean
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
)
SELECT symbol, date, mid + 2 * sd AS bb_upper, mid AS bb_mid, mid - 2 * sd AS bb_lower FROM b
