-- The loaded prices as they stood before the increment.
SELECT ticker, date, open, high, low, close, volume
FROM ({clean_deliveries})
WHERE feed = 'stocks' AND fetched_at < TIMESTAMP '2023-07-01'
    AND ticker IN (SELECT ticker FROM watchlist) AND year(date) BETWEEN 2020 AND 2023
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, bar_id DESC) = 1
