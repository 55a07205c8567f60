-- The wanted symbols without a bar in their period.
WITH sought AS (
    SELECT 'stock' AS kind, w.ticker AS symbol, year(date) BETWEEN 2020 AND 2023 AS in_period
    FROM watchlist w LEFT JOIN price_bars b ON b.ticker = w.ticker
    WHERE w.ticker IS NOT NULL
    UNION ALL
    SELECT kind, symbol, date BETWEEN DATE '2021-02-01' AND DATE '2024-02-01'
    FROM ({proxy_symbols}) LEFT JOIN proxy_bars ON ticker = symbol
)
SELECT
    kind, symbol,
    CASE WHEN count(in_period) > 0 THEN 'outside_period' ELSE 'no_bars' END AS reason
FROM sought
GROUP BY kind, symbol
HAVING count(*) FILTER (in_period) = 0
