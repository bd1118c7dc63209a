-- ATR 14: adjusted exponential mean of true range, NULL before bar 14.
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
t AS (
    SELECT *, greatest(high - low, abs(high - prev), abs(low - prev)) AS tr FROM s
),
e(symbol, i, date, tr, acc) AS (
    SELECT symbol, i, date, tr, tr FROM t WHERE i = 1
    UNION ALL
    SELECT t.symbol, t.i, t.date, t.tr, (1 - 1 / 14e0) * e.acc + t.tr
    FROM e JOIN t ON t.symbol = e.symbol AND t.i = e.i + 1
)
SELECT symbol, date, tr AS true_range,
       CASE WHEN i >= 14 THEN acc * (1 / 14e0) / (1 - pow(1 - 1 / 14e0, i)) END AS atr
FROM e
