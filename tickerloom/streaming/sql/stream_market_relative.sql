-- Each stock's move from open to close beside that of its country index.
WITH moves AS (
    SELECT feed, ticker, date, close / open - 1 AS move
    FROM ({current_deliveries})
    WHERE close > 0 AND open > 0
)
SELECT
    s.ticker, s.date, market_index,
    s.move AS stock_move,
    m.move AS market_move,
    s.move - m.move AS excess_move
FROM moves s
JOIN ({load_assets}) a ON a.ticker = s.ticker
JOIN moves m ON m.ticker = market_index AND m.date = s.date
WHERE s.feed = 'stocks' AND m.feed = 'proxies'
