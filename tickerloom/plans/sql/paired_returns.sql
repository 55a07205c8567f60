-- Each company's daily return beside that of its country index.
WITH day_returns AS ({daily_returns})
SELECT s.ticker, s.date, a.market_index, s.day_return AS stock_return, m.day_return AS index_return
FROM day_returns s
JOIN ({load_assets}) a ON a.ticker = s.ticker
JOIN day_returns m ON m.ticker = a.market_index AND m.date = s.date
WHERE s.feed = 'stocks' AND m.feed = 'proxies'
