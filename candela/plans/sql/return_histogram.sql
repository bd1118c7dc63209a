-- 60 equal-width bins of percent returns per symbol, empty bins included.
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
),
x AS (SELECT symbol, 100 * r AS x FROM rets WHERE r IS NOT NULL),
bounds AS (SELECT symbol, min(x) AS lo, max(x) AS hi FROM x GROUP BY symbol),
binned AS (
    SELECT x.symbol,
           CASE WHEN b.hi = b.lo THEN 1
                ELSE least(CAST(floor((x.x - b.lo) / ((b.hi - b.lo) / 60e0)) AS BIGINT) + 1, 60) END AS bin
    FROM x JOIN bounds b USING (symbol)
),
counts AS (SELECT symbol, bin, count(*) AS n FROM binned GROUP BY symbol, bin),
grid AS (SELECT symbol, lo, hi, unnest(range(1, 61)) AS bin FROM bounds)
SELECT g.symbol, CAST(g.bin AS INTEGER) AS bin,
       g.lo + (g.bin - 1) * ((g.hi - g.lo) / 60e0) AS bin_low,
       g.lo + g.bin * ((g.hi - g.lo) / 60e0) AS bin_high,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM grid g LEFT JOIN counts c ON c.symbol = g.symbol AND c.bin = g.bin
