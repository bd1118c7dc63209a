-- Observed futures against cost-of-carry fair value.
WITH q AS (SELECT DISTINCT * FROM futures_quotes),
f AS (SELECT quote_id, futures, spot * exp((rate - div_yield) * days / 365e0) AS fair_value FROM q)
SELECT quote_id, fair_value, futures AS observed, futures - fair_value AS mispricing,
       (futures - fair_value) / nullif(fair_value, 0) AS mispricing_pct
FROM f
