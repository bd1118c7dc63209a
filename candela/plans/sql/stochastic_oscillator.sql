-- Stochastic %K (14 bars) and %D (3 values of %K).
WITH clean AS (
    SELECT symbol, date, open, high, low, close, volume
    FROM daily_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC) = 1
        AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
        AND volume IS NOT NULL
),
k AS (
    SELECT symbol, date,
           CASE WHEN row_number() OVER w >= 14 THEN
               100 * (close - min(low) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))
               / nullif(max(high) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
                        - min(low) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW), 0)
           END AS stoch_k
    FROM clean
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
)
SELECT symbol, date, stoch_k,
       CASE WHEN count(stoch_k) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3
            THEN avg(stoch_k) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS stoch_d
FROM k
WINDOW w AS (PARTITION BY symbol ORDER BY date)
