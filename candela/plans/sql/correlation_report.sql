-- Correlation matrix of the first eight catalogue futures over the year to 2024-12-31.
WITH clean AS (
    SELECT symbol, date, open, high, low, close, volume
    FROM daily_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC) = 1
        AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
        AND volume IS NOT NULL
),
win AS (
    SELECT * FROM clean WHERE date > DATE '2024-12-31' - INTERVAL 12 MONTH AND date <= DATE '2024-12-31'
),
top AS (
    SELECT symbol, label FROM instruments WHERE asset_class = 'future' ORDER BY ordinal, symbol LIMIT 8
),
uni AS (SELECT DISTINCT t.symbol, t.label FROM top t JOIN win w ON w.symbol = t.symbol),
rets AS (
    SELECT w.symbol, w.date, w.close / nullif(lag(w.close) OVER (PARTITION BY w.symbol ORDER BY w.date), 0) - 1 AS r
    FROM win w JOIN uni u ON u.symbol = w.symbol
),
pairs AS (
    SELECT a.symbol AS sa, b.symbol AS sb, a.r AS x, b.r AS y
    FROM rets a JOIN rets b ON a.date = b.date
    WHERE a.r IS NOT NULL AND b.r IS NOT NULL
),
st AS (
    SELECT sa, sb, count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS c
    FROM pairs GROUP BY sa, sb
)
SELECT u1.symbol AS symbol_a, u1.label AS label_a, u2.symbol AS symbol_b, u2.label AS label_b,
       coalesce(st.n, 0) AS n_obs, CASE WHEN st.c IS NOT NULL THEN greatest(-1e0, least(1e0, st.c)) END AS corr
FROM uni u1 CROSS JOIN uni u2
LEFT JOIN st ON st.sa = u1.symbol AND st.sb = u2.symbol
