-- Cost-of-carry fair value.
WITH q AS (SELECT DISTINCT * FROM futures_quotes)
SELECT quote_id, spot * exp((rate - div_yield) * days / 365e0) AS fair_value FROM q
