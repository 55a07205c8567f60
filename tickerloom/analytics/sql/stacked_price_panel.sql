-- Stock and proxy bars, numbered in one order.
SELECT *, row_number() OVER (ORDER BY ticker, date, kind) AS position
FROM (
    SELECT 'stock' AS kind, ticker, date, close, volume FROM ({load_prices})
    UNION ALL SELECT * FROM ({proxy_prices})
)
