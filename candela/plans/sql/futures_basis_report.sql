-- Latest quote per contract with basis and carry check.
WITH q AS (
    SELECT * FROM futures_quotes
    QUALIFY row_number() OVER (PARTITION BY contract_code ORDER BY quote_ts DESC, quote_id DESC) = 1
),
f AS (SELECT *, spot * exp((rate - div_yield) * days / 365e0) AS fair_value FROM q)
SELECT f.contract_code, f.symbol, i.label, f.quote_ts, f.spot, f.futures,
       CASE WHEN f.spot IS NOT NULL AND f.futures IS NOT NULL THEN f.futures - f.spot END AS basis,
       CASE WHEN f.spot IS NOT NULL AND f.futures IS NOT NULL THEN (f.futures - f.spot) / nullif(f.spot, 0) END AS basis_pct,
       CASE WHEN f.spot IS NULL OR f.futures IS NULL THEN NULL
            WHEN f.futures - f.spot > 0 THEN 'Contango' WHEN f.futures - f.spot < 0 THEN 'Backwardation'
            ELSE 'Flat' END AS state,
       f.fair_value, f.futures - f.fair_value AS mispricing,
       (f.futures - f.fair_value) / nullif(f.fair_value, 0) AS mispricing_pct
FROM f LEFT JOIN instruments i ON i.symbol = f.symbol
