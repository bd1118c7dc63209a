-- Black-Scholes-Merton value of every booked contract (Hart's normal CDF).
WITH b AS (
    SELECT contract_id, symbol, spot, strike, rate, sigma, div_yield, market_price,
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
         ELSE 0e0 END) END) END AS n2 FROM x)
SELECT contract_id, is_call, t AS t_years,
       CASE WHEN NOT ok THEN NULL
            WHEN zero THEN greatest(0e0, w * (spot - strike))
            ELSE w * (spot * exp(-div_yield * t) * n1 - strike * exp(-rate * t) * n2) END AS price
FROM n
