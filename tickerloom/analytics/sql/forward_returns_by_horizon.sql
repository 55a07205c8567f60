-- Each bar paired with the one 2, 5, 20 and 252 rows later.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS place
    FROM ({current_stock_bars})
)
SELECT
    a.ticker, a.date, horizon,
    b.date AS end_date,
    b.close / a.close - 1 AS future_return,
    CAST(future_return > 0 AS INTEGER) AS target
FROM (SELECT *, unnest([2, 5, 20, 252]) AS horizon FROM numbered) a
JOIN numbered b ON b.ticker = a.ticker AND b.place = a.place + horizon
WHERE a.close <> 0 AND b.close IS NOT NULL
