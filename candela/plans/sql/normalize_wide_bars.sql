-- Long bars from wide exports: element i of each array belongs to tickers[i].
WITH long AS (
    SELECT date, unnest(tickers) AS symbol, unnest(open) AS open, unnest(high) AS high, unnest(low) AS low,
           unnest(close) AS close, unnest(volume) AS volume
    FROM vendor_wide
)
SELECT DISTINCT symbol, date, open, high, low, close, volume
FROM long
WHERE symbol IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
  AND close IS NOT NULL AND volume IS NOT NULL
