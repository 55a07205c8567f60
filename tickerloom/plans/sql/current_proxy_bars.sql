-- The current bar of each fund or index and date.
SELECT ticker, date, open, high, low, close, volume
FROM ({current_deliveries}) WHERE feed = 'proxies'
