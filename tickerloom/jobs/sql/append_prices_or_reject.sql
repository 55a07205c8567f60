-- Per ticker, whether its batch is free of null and stored keys.
WITH offered AS (SELECT DISTINCT ticker, date FROM price_bars WHERE ticker IS NOT NULL)
SELECT
    coalesce(o.ticker, s.ticker) AS ticker,
    count(s.ticker) AS stored_rows,
    count(o.ticker) AS batch_rows,
    count(o.ticker) FILTER (o.date IS NULL) AS null_keys,
    count(o.ticker) FILTER (s.ticker IS NOT NULL) AS clashes,
    CASE
        WHEN batch_rows = 0 THEN 'no_batch'
        WHEN null_keys = 0 AND clashes = 0 THEN 'appended'
        ELSE 'rejected'
    END AS status,
    stored_rows + CASE WHEN status = 'appended' THEN batch_rows ELSE 0 END AS final_rows
FROM offered o FULL JOIN stored_prices s ON s.ticker = o.ticker AND s.date = o.date
GROUP BY 1
