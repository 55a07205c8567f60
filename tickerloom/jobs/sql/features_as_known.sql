-- The indicators of the deliveries fetched by each of two instants.
WITH known AS (
    SELECT *
    FROM ({clean_deliveries}),
        (VALUES (TIMESTAMP '2022-06-15 18:00:00'), (TIMESTAMP '2023-09-29 22:00:00')) AS t (as_of)
    WHERE feed = 'stocks' AND fetched_at <= as_of
        AND ticker IN (SELECT ticker FROM watchlist) AND year(date) BETWEEN 2020 AND 2023
    QUALIFY row_number()
        OVER (PARTITION BY as_of, ticker, date ORDER BY fetched_at DESC, bar_id DESC) = 1
), bars AS (
    SELECT struct_pack(as_of, ticker) AS ticker, date, open, high, low, close, volume FROM known
)
SELECT unnest(ticker), * EXCLUDE (ticker) FROM ({feature_rows})
