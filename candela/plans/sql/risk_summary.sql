-- One risk row per symbol: volatility, Sharpe, Sortino, max drawdown, both VaRs and beta to ^BRDX.
WITH clean AS (
    SELECT symbol, date, open, high, low, close, volume
    FROM daily_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC) = 1
        AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
        AND volume IS NOT NULL
),
rets AS (
    SELECT symbol, date, close,
           close / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY date), 0) - 1 AS r,
           close / nullif(first_value(close) OVER (PARTITION BY symbol ORDER BY date), 0) AS growth
    FROM clean
),
dd AS (
    SELECT *, growth / nullif(max(growth) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) - 1 AS drawdown
    FROM rets
),
stats AS (
    SELECT symbol, stddev_samp(r) * sqrt(252) AS annualized_volatility,
           sqrt(252) * (avg(r) - 0.06e0 / 252) / nullif(stddev_samp(r), 0) AS sharpe_ratio,
           sqrt(252) * (avg(r) - 0.06e0 / 252) / nullif(stddev_samp(CASE WHEN r < 0 THEN r END), 0) AS sortino_ratio,
           min(drawdown) AS max_drawdown, -quantile_cont(r, 0.05) AS historical_var,
           -(avg(r) + (-1.6448536269514722e0) * stddev_samp(r)) AS parametric_var
    FROM dd GROUP BY symbol
),
pairs AS (
    SELECT a.symbol, a.r AS x, b.r AS y
    FROM rets a JOIN rets b ON b.symbol = '^BRDX' AND a.date = b.date
    WHERE a.r IS NOT NULL AND b.r IS NOT NULL
),
betas AS (SELECT symbol, covar_samp(x, y) / nullif(var_pop(y), 0) AS beta FROM pairs GROUP BY symbol)
SELECT s.*, b.beta FROM stats s LEFT JOIN betas b ON b.symbol = s.symbol
