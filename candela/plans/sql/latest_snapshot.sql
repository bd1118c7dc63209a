-- Last bar per symbol: close, change on the previous close, volatility_20 and rsi_14.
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
e(symbol, i, date, g, l) AS (
    SELECT symbol, i, date, 0e0, 0e0 FROM s WHERE i = 1
    UNION ALL
    SELECT s.symbol, s.i, s.date, (1 - 1 / 14e0) * e.g + greatest(s.mv, 0e0), (1 - 1 / 14e0) * e.l + greatest(-s.mv, 0e0)
    FROM e JOIN s ON s.symbol = e.symbol AND s.i = e.i + 1
),
v AS (
    SELECT symbol, date, close, coalesce(prev, close) AS prev_close,
           CASE WHEN count(close / nullif(prev, 0) - 1) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
                THEN stddev_samp(close / nullif(prev, 0) - 1) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) * sqrt(252)
           END AS volatility_20
    FROM s
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
last AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC) = 1)
SELECT last.symbol, last.date, last.close AS last_close, last.prev_close, last.close - last.prev_close AS change,
       coalesce(100 * (last.close - last.prev_close) / nullif(last.prev_close, 0), 0e0) AS change_pct,
       last.volatility_20,
       CASE WHEN e.i >= 15 AND e.l > 0 THEN 100 - 100 / (1 + e.g / e.l) END AS rsi_14
FROM last JOIN e ON e.symbol = last.symbol AND e.date = last.date
