-- Returns between consecutive positive closes, in both feeds.
SELECT
    feed, ticker, date, close,
    lag(close) OVER w AS previous_close,
    close / lag(close) OVER w - 1 AS day_return
FROM ({current_deliveries})
WHERE close > 0
WINDOW w AS (PARTITION BY feed, ticker ORDER BY date)
QUALIFY previous_close IS NOT NULL
