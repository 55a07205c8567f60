-- The runs of five or more bars with the same close.
WITH runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY ticker ORDER BY date)
            - row_number() OVER (PARTITION BY ticker, close ORDER BY date) AS run
    FROM ({current_stock_bars})
)
SELECT
    ticker,
    min(date) AS start_date,
    max(date) AS end_date,
    count(*) AS sessions,
    close,
    count(*) FILTER (volume = 0) AS zero_volume_sessions
FROM runs
WHERE close IS NOT NULL
GROUP BY ticker, close, run
HAVING count(*) >= 5
