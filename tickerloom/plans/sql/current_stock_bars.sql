-- The current bar of each stock and date.
SELECT ticker, date, open, high, low, close, volume
FROM ({current_deliveries}) WHERE feed = 'stocks'
