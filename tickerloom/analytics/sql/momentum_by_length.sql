-- Each bar against the one 5, 10 and 60 rows back, with the deviation of the returns between.
WITH moves AS (
    SELECT
        ticker, date, close,
        close / nullif(lag(close) OVER (PARTITION BY ticker ORDER BY date), 0) - 1 AS move
    FROM ({current_stock_bars})
)
SELECT
    ticker, date, window_rows,
    lag(close, window_rows) OVER (PARTITION BY ticker, window_rows ORDER BY date) AS close_lag,
    CASE WHEN count(move) OVER w = window_rows THEN stddev_samp(move) OVER w END AS volatility,
    close - close_lag AS momentum,
    close / nullif(close_lag, 0) - 1 AS period_return
FROM (SELECT *, unnest([5, 10, 60]) AS window_rows FROM moves)
WINDOW w AS (PARTITION BY ticker, window_rows ORDER BY date ROWS window_rows - 1 PRECEDING)
