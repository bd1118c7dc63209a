-- Pearson correlation of returns for every ordered pair of core futures and indices over shared dates.
WITH clean AS (
    SELECT symbol, date, open, high, low, close, volume
    FROM daily_bars
    WHERE symbol IN (SELECT symbol FROM instruments WHERE ordinal BETWEEN 1 AND 13 OR ordinal BETWEEN 101 AND 105)
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC) = 1
        AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
        AND volume IS NOT NULL
),
rets AS (
    SELECT symbol, date, close,
           close / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY date), 0) - 1 AS r
    FROM clean
),
pairs AS (
    SELECT a.symbol AS sa, b.symbol AS sb, a.r AS x, b.r AS y
    FROM rets a JOIN rets b ON a.date = b.date
    WHERE a.r IS NOT NULL AND b.r IS NOT NULL
),
st AS (
    SELECT sa, sb, count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS c
    FROM pairs GROUP BY sa, sb
),
syms AS (SELECT DISTINCT symbol FROM clean)
SELECT s1.symbol AS symbol_a, s2.symbol AS symbol_b, coalesce(st.n, 0) AS n_obs,
       CASE WHEN st.c IS NOT NULL THEN greatest(-1e0, least(1e0, st.c)) END AS corr
FROM syms s1 CROSS JOIN syms s2
LEFT JOIN st ON st.sa = s1.symbol AND st.sb = s2.symbol
