-- Clean bars with the fifteen standard indicators (exponential means as one recursion).
WITH RECURSIVE clean AS (
    SELECT symbol, date, open, high, low, close, volume
    FROM daily_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC) = 1
        AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
        AND volume IS NOT NULL
),
s AS (
    SELECT symbol, date, open, high, low, close, volume,
           row_number() OVER w AS i,
           close - lag(close) OVER w AS mv,
           close / nullif(lag(close) OVER w, 0) - 1 AS r,
           greatest(high - low, abs(high - lag(close) OVER w), abs(low - lag(close) OVER w)) AS tr,
           CASE WHEN row_number() OVER w >= 20 THEN avg(close) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS sma_20,
           CASE WHEN row_number() OVER w >= 50 THEN avg(close) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS sma_50,
           CASE WHEN row_number() OVER w >= 20 THEN stddev_samp(close) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS sd_20,
           CASE WHEN row_number() OVER w >= 14 THEN
               100 * (close - min(low) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))
               / nullif(max(high) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
                        - min(low) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW), 0) END AS stoch_k
    FROM clean
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
e(symbol, i, date, e20, f, sl, sig, g, l, a) AS (
    SELECT symbol, i, date, close, close, close, 0e0, 0e0, 0e0, tr FROM s WHERE i = 1
    UNION ALL
    SELECT s.symbol, s.i, s.date,
           (1 - 2 / 21e0) * e.e20 + (2 / 21e0) * s.close,
           (1 - 2 / 13e0) * e.f + (2 / 13e0) * s.close,
           (1 - 2 / 27e0) * e.sl + (2 / 27e0) * s.close,
           (1 - 2 / 10e0) * e.sig + (2 / 10e0) * (((1 - 2 / 13e0) * e.f + (2 / 13e0) * s.close)
                                                 - ((1 - 2 / 27e0) * e.sl + (2 / 27e0) * s.close)),
           (1 - 1 / 14e0) * e.g + greatest(s.mv, 0e0),
           (1 - 1 / 14e0) * e.l + greatest(-s.mv, 0e0),
           (1 - 1 / 14e0) * e.a + s.tr
    FROM e JOIN s ON s.symbol = e.symbol AND s.i = e.i + 1
),
ind AS (
    SELECT s.symbol, s.date, s.open, s.high, s.low, s.close, s.volume, s.i,
           s.sma_20, s.sma_50, e.e20 AS ema_20,
           CASE WHEN s.i >= 15 AND e.l > 0 THEN 100 - 100 / (1 + e.g / e.l) END AS rsi_14,
           e.f - e.sl AS macd, e.sig AS macd_signal, (e.f - e.sl) - e.sig AS macd_hist,
           s.sma_20 + 2 * s.sd_20 AS bb_upper, s.sma_20 AS bb_mid, s.sma_20 - 2 * s.sd_20 AS bb_lower,
           CASE WHEN s.i >= 14 THEN e.a * (1 / 14e0) / (1 - pow(1 - 1 / 14e0, s.i)) END AS atr_14,
           s.stoch_k,
           CASE WHEN count(s.stoch_k) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3
                THEN avg(s.stoch_k) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS stoch_d,
           s.r AS daily_return,
           CASE WHEN count(s.r) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
                THEN stddev_samp(s.r) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) * sqrt(252) END AS volatility_20
    FROM s JOIN e ON e.symbol = s.symbol AND e.i = s.i
    WINDOW w AS (PARTITION BY s.symbol ORDER BY s.date)
)
SELECT symbol, date, open, high, low, close, volume, sma_20, sma_50, ema_20, rsi_14, macd, macd_signal, macd_hist,
       bb_upper, bb_mid, bb_lower, atr_14, stoch_k, stoch_d, daily_return, volatility_20
FROM ind
