-- A 30-day at-the-money call and put per symbol from its last close and 20-bar volatility.
WITH clean AS (
    SELECT symbol, date, open, high, low, close, volume
    FROM daily_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC) = 1
        AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
        AND volume IS NOT NULL
),
v AS (
    SELECT symbol, date, close,
           CASE WHEN count(r) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
                THEN stddev_samp(r) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) * sqrt(252) END AS vol
    FROM (SELECT *, close / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY date), 0) - 1 AS r FROM clean)
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
last AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC) = 1),
option_book AS (
    SELECT CAST(NULL AS BIGINT) AS contract_id, symbol, t.option_type, close AS spot,
           round_even(close, 0) AS strike, 30 AS days, 0.065e0 AS rate,
           least(greatest(coalesce(nullif(vol, 0), 0.25e0), 0.05e0), 1.0e0) AS sigma, 0e0 AS div_yield,
           CAST(NULL AS DOUBLE) AS market_price
    FROM last CROSS JOIN (VALUES ('call'), ('put')) t(option_type)
),
b AS (
    SELECT contract_id, symbol, option_type, spot, strike, rate, sigma, div_yield, market_price,
           option_type = 'call' AS is_call, days / 365e0 AS t,
           CASE WHEN option_type = 'call' THEN 1e0 ELSE -1e0 END AS w,
           (spot IS NOT NULL AND strike IS NOT NULL AND days IS NOT NULL AND rate IS NOT NULL AND sigma IS NOT NULL
            AND div_yield IS NOT NULL AND option_type IS NOT NULL) AS ok,
           (days <= 0 OR sigma <= 0) AS zero
    FROM option_book
),
d AS (
    SELECT *, CASE WHEN NOT zero AND spot > 0 AND strike > 0
                   THEN (ln(spot / strike) + (rate - div_yield + sigma * sigma / 2) * t) / (sigma * sqrt(t)) END AS d1
    FROM b
),
x AS (SELECT *, w * d1 AS x1, w * (d1 - sigma * sqrt(t)) AS x2 FROM d),
n AS (SELECT *, CASE WHEN x1 IS NULL THEN NULL ELSE (CASE WHEN x1 > 0 THEN 1 - (CASE
         WHEN abs(x1) < 7.07106781186547 THEN exp(-abs(x1) * abs(x1) / 2)
              * ((((((0.0352624965998911e0 * abs(x1) + 0.700383064443688e0) * abs(x1) + 6.37396220353165e0) * abs(x1)
                  + 33.912866078383e0) * abs(x1) + 112.079291497871e0) * abs(x1) + 221.213596169931e0) * abs(x1)
                  + 220.206867912376e0)
              / (((((((0.0883883476483184e0 * abs(x1) + 1.75566716318264e0) * abs(x1) + 16.064177579207e0) * abs(x1)
                  + 86.7807322029461e0) * abs(x1) + 296.564248779674e0) * abs(x1) + 637.333633378831e0) * abs(x1)
                  + 793.826512519948e0) * abs(x1) + 440.413735824752e0)
         WHEN abs(x1) < 37 THEN exp(-abs(x1) * abs(x1) / 2)
              / (abs(x1) + 1 / (abs(x1) + 2 / (abs(x1) + 3 / (abs(x1) + 4 / (abs(x1) + 0.65e0))))) / 2.506628274631e0
         ELSE 0e0 END) ELSE (CASE
         WHEN abs(x1) < 7.07106781186547 THEN exp(-abs(x1) * abs(x1) / 2)
              * ((((((0.0352624965998911e0 * abs(x1) + 0.700383064443688e0) * abs(x1) + 6.37396220353165e0) * abs(x1)
                  + 33.912866078383e0) * abs(x1) + 112.079291497871e0) * abs(x1) + 221.213596169931e0) * abs(x1)
                  + 220.206867912376e0)
              / (((((((0.0883883476483184e0 * abs(x1) + 1.75566716318264e0) * abs(x1) + 16.064177579207e0) * abs(x1)
                  + 86.7807322029461e0) * abs(x1) + 296.564248779674e0) * abs(x1) + 637.333633378831e0) * abs(x1)
                  + 793.826512519948e0) * abs(x1) + 440.413735824752e0)
         WHEN abs(x1) < 37 THEN exp(-abs(x1) * abs(x1) / 2)
              / (abs(x1) + 1 / (abs(x1) + 2 / (abs(x1) + 3 / (abs(x1) + 4 / (abs(x1) + 0.65e0))))) / 2.506628274631e0
         ELSE 0e0 END) END) END AS n1, CASE WHEN x2 IS NULL THEN NULL ELSE (CASE WHEN x2 > 0 THEN 1 - (CASE
         WHEN abs(x2) < 7.07106781186547 THEN exp(-abs(x2) * abs(x2) / 2)
              * ((((((0.0352624965998911e0 * abs(x2) + 0.700383064443688e0) * abs(x2) + 6.37396220353165e0) * abs(x2)
                  + 33.912866078383e0) * abs(x2) + 112.079291497871e0) * abs(x2) + 221.213596169931e0) * abs(x2)
                  + 220.206867912376e0)
              / (((((((0.0883883476483184e0 * abs(x2) + 1.75566716318264e0) * abs(x2) + 16.064177579207e0) * abs(x2)
                  + 86.7807322029461e0) * abs(x2) + 296.564248779674e0) * abs(x2) + 637.333633378831e0) * abs(x2)
                  + 793.826512519948e0) * abs(x2) + 440.413735824752e0)
         WHEN abs(x2) < 37 THEN exp(-abs(x2) * abs(x2) / 2)
              / (abs(x2) + 1 / (abs(x2) + 2 / (abs(x2) + 3 / (abs(x2) + 4 / (abs(x2) + 0.65e0))))) / 2.506628274631e0
         ELSE 0e0 END) ELSE (CASE
         WHEN abs(x2) < 7.07106781186547 THEN exp(-abs(x2) * abs(x2) / 2)
              * ((((((0.0352624965998911e0 * abs(x2) + 0.700383064443688e0) * abs(x2) + 6.37396220353165e0) * abs(x2)
                  + 33.912866078383e0) * abs(x2) + 112.079291497871e0) * abs(x2) + 221.213596169931e0) * abs(x2)
                  + 220.206867912376e0)
              / (((((((0.0883883476483184e0 * abs(x2) + 1.75566716318264e0) * abs(x2) + 16.064177579207e0) * abs(x2)
                  + 86.7807322029461e0) * abs(x2) + 296.564248779674e0) * abs(x2) + 637.333633378831e0) * abs(x2)
                  + 793.826512519948e0) * abs(x2) + 440.413735824752e0)
         WHEN abs(x2) < 37 THEN exp(-abs(x2) * abs(x2) / 2)
              / (abs(x2) + 1 / (abs(x2) + 2 / (abs(x2) + 3 / (abs(x2) + 4 / (abs(x2) + 0.65e0))))) / 2.506628274631e0
         ELSE 0e0 END) END) END AS n2 FROM x),
p AS (SELECT *, exp(-d1 * d1 / 2) / sqrt(2 * pi()) AS pdf, exp(-div_yield * t) AS dq, exp(-rate * t) AS dr FROM n)
SELECT symbol, option_type, spot, strike, sigma,
       CASE WHEN NOT ok THEN NULL
            WHEN zero THEN greatest(0e0, w * (spot - strike))
            ELSE w * (spot * dq * n1 - strike * dr * n2) END AS price,
       CASE WHEN NOT ok THEN NULL WHEN zero THEN 0e0 ELSE w * dq * n1 END AS delta,
       CASE WHEN NOT ok THEN NULL WHEN zero THEN 0e0 ELSE dq * pdf / (spot * sigma * sqrt(t)) END AS gamma,
       CASE WHEN NOT ok THEN NULL WHEN zero THEN 0e0 ELSE spot * dq * pdf * sqrt(t) / 100 END AS vega,
       CASE WHEN NOT ok THEN NULL WHEN zero THEN 0e0
            ELSE (-spot * dq * pdf * sigma / (2 * sqrt(t)) - w * rate * strike * dr * n2 + w * div_yield * spot * dq * n1) / 365 END AS theta,
       CASE WHEN NOT ok THEN NULL WHEN zero THEN 0e0 ELSE w * strike * t * dr * n2 / 100 END AS rho
FROM p
