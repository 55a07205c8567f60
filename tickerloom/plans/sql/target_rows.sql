-- The target table of `bars`, which the including query supplies.
SELECT
    ticker, date,
    lead(close, 5) OVER w / nullif(close, 0) - 1 AS future_return_5d,
    lead(close, 20) OVER w / nullif(close, 0) - 1 AS future_return_20d,
    CAST(future_return_5d > 0 AS INTEGER) AS target_5d,
    CAST(future_return_20d > 0 AS INTEGER) AS target_20d
FROM bars
WINDOW w AS (PARTITION BY ticker ORDER BY date)
QUALIFY future_return_5d IS NOT NULL AND future_return_20d IS NOT NULL
