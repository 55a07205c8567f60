-- The runs of feature rows outside the same band.
WITH runs AS (
    SELECT *,
        CASE
            WHEN bb_position - 1 > 1e-9 THEN 'above'
            WHEN bb_position < -1e-9 THEN 'below'
        END AS side,
        row_number() OVER (PARTITION BY ticker ORDER BY date)
            - row_number() OVER (PARTITION BY ticker, side ORDER BY date) AS run
    FROM ({stock_features})
)
SELECT
    ticker,
    min(date) AS start_date,
    max(date) AS end_date,
    side,
    count(*) AS sessions,
    arg_max(bb_position, abs(bb_position)) AS extreme_position
FROM runs
WHERE side IS NOT NULL
GROUP BY ticker, side, run
