-- Latest download per bar; only a missing price drops it; seq is the date order within symbol.
WITH latest AS (
    SELECT symbol, date, open, high, low, close, volume
    FROM daily_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC) = 1
)
SELECT symbol, date, row_number() OVER (PARTITION BY symbol ORDER BY date) AS seq, open, high, low, close, volume
FROM latest
WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
