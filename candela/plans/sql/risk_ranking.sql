-- Top twenty Sharpe ratios with their max drawdown and volatility.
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
g AS (
    SELECT symbol, date, r,
           close / nullif(first_value(close) OVER (PARTITION BY symbol ORDER BY date), 0) AS growth
    FROM rets
),
d AS (
    SELECT symbol, r,
           growth / nullif(max(growth) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) - 1 AS dd
    FROM g
),
s AS (
    SELECT symbol, sqrt(252) * (avg(r) - 0.06e0 / 252) / nullif(stddev_samp(r), 0) AS sharpe_ratio,
           min(dd) AS max_drawdown, stddev_samp(r) * sqrt(252) AS annualized_volatility
    FROM d GROUP BY symbol
)
SELECT CAST(row_number() OVER (ORDER BY sharpe_ratio DESC, symbol) AS INTEGER) AS rank, symbol, sharpe_ratio,
       max_drawdown, annualized_volatility
FROM s WHERE sharpe_ratio IS NOT NULL
ORDER BY sharpe_ratio DESC, symbol LIMIT 20
