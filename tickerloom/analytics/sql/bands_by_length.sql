-- Mean, deviation and bands of each bar's last 20, 50 and 200 closes.
WITH lengths AS (
    SELECT ticker, date, close, unnest([20, 50, 200]) AS window_rows FROM ({current_stock_bars})
), rolled AS (
    SELECT *,
        CASE WHEN count(close) OVER w = window_rows THEN avg(close) OVER w END AS ma,
        CASE
            WHEN count(close) OVER w < window_rows THEN NULL
            WHEN min(close) OVER w = max(close) OVER w THEN 0
            ELSE stddev_samp(close) OVER w
        END AS sd
    FROM lengths
    WINDOW w AS (PARTITION BY ticker, window_rows ORDER BY date ROWS window_rows - 1 PRECEDING)
)
SELECT
    ticker, date, window_rows, ma, sd,
    ma + 2 * sd AS bb_upper,
    ma - 2 * sd AS bb_lower,
    (close - bb_lower) / nullif(bb_upper - bb_lower, 0) AS bb_position,
    close - ma AS ma_diff
FROM rolled
