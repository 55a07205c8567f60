-- The latest delivery of each stock and date.
SELECT ticker, date, open, high, low, close, volume, fetched_at, bar_id
FROM ({current_deliveries})
WHERE feed = 'stocks'
