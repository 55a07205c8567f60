-- Mean gain, mean loss and RSI of each bar's last 7, 14 and 28 changes.
WITH changes AS (
    SELECT ticker, date, close - lag(close) OVER (PARTITION BY ticker ORDER BY date) AS change
    FROM ({current_stock_bars})
)
SELECT
    ticker, date, window_rows,
    CASE WHEN count(change) OVER w = window_rows
        THEN avg(greatest(change, 0)) OVER w END AS avg_gain,
    CASE WHEN count(change) OVER w = window_rows
        THEN avg(greatest(-change, 0)) OVER w END AS avg_loss,
    100 * avg_gain / nullif(avg_gain + avg_loss, 0) AS rsi
FROM (SELECT *, unnest([7, 14, 28]) AS window_rows FROM changes)
WINDOW w AS (PARTITION BY ticker, window_rows ORDER BY date ROWS window_rows - 1 PRECEDING)
