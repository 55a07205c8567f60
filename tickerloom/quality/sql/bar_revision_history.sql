-- The deliveries that changed their bar, each valid until the next.
WITH changes AS (
    SELECT *, [open, high, low, close, volume] AS bar
    FROM ({clean_deliveries})
    WHERE feed = 'stocks' AND ticker IS NOT NULL AND date IS NOT NULL
    QUALIFY bar IS DISTINCT FROM
        lag(bar) OVER (PARTITION BY ticker, date ORDER BY fetched_at, bar_id)
)
SELECT
    ticker, date,
    CAST(row_number() OVER w AS INTEGER) AS version,
    fetched_at AS valid_from,
    lead(fetched_at) OVER w AS valid_to,
    open, high, low, close, volume
FROM changes
WINDOW w AS (PARTITION BY ticker, date ORDER BY fetched_at, bar_id)
