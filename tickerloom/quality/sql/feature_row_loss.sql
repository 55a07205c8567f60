-- Each stock's bars by the first reason that they have no feature row.
WITH fates AS (
    SELECT p.ticker,
        CASE
            WHEN f.ticker IS NOT NULL THEN 'kept'
            WHEN count(*) OVER w < 50 THEN 'warm_up'
            WHEN list_count([open, high, low, close, volume]) < 5 THEN 'own_missing'
            WHEN count(close) OVER w < 50 THEN 'window_missing'
            ELSE 'undefined'
        END AS fate
    FROM ({load_prices}) p LEFT JOIN ({stock_features}) f ON f.ticker = p.ticker AND f.date = p.date
    WINDOW w AS (PARTITION BY p.ticker ORDER BY p.date ROWS 49 PRECEDING)
)
SELECT
    ticker,
    count(*) AS bars,
    count(*) FILTER (fate = 'kept') AS kept,
    count(*) FILTER (fate = 'warm_up') AS warm_up,
    count(*) FILTER (fate = 'own_missing') AS own_missing,
    count(*) FILTER (fate = 'window_missing') AS window_missing,
    count(*) FILTER (fate = 'undefined') AS undefined
FROM fates
GROUP BY ticker
