-- Gains of 25 percent or more by companies that were small before that day.
SELECT r.ticker, r.date, previous_close, close, day_return, market_cap
FROM ({daily_returns}) r
ASOF JOIN ({load_fundamentals}) f ON f.ticker = r.ticker AND f.date < r.date
WHERE feed = 'stocks' AND round(day_return, 9) >= 0.25 AND market_cap > 0 AND market_cap < 3e9
