-- Basis against spot with its sign state.
WITH q AS (SELECT DISTINCT * FROM futures_quotes)
SELECT quote_id, contract_code,
       CASE WHEN spot IS NOT NULL AND futures IS NOT NULL THEN futures - spot END AS basis,
       CASE WHEN spot IS NOT NULL AND futures IS NOT NULL THEN (futures - spot) / nullif(spot, 0) END AS basis_pct,
       CASE WHEN spot IS NULL OR futures IS NULL THEN NULL
            WHEN futures - spot > 0 THEN 'Contango' WHEN futures - spot < 0 THEN 'Backwardation' ELSE 'Flat' END AS state
FROM q
