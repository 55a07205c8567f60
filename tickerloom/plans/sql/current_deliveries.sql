-- The latest delivery of each feed, ticker and date.
SELECT * FROM ({clean_deliveries})
WHERE ticker IS NOT NULL AND date IS NOT NULL
QUALIFY row_number()
    OVER (PARTITION BY feed, ticker, date ORDER BY fetched_at DESC, bar_id DESC) = 1
