-- Each stock's deepest fall from an earlier high.
WITH falls AS (
    SELECT
        ticker, date, close,
        max(close) OVER (PARTITION BY ticker ORDER BY date) AS peak,
        1 - close / peak AS drawdown
    FROM ({current_stock_bars})
    WHERE close > 0
), troughs AS (
    SELECT ticker, min(date) AS trough_date, arg_min(peak, date) AS height
    FROM (
        SELECT *, max(drawdown) OVER (PARTITION BY ticker) AS deepest FROM falls
        QUALIFY deepest > 0 AND deepest - drawdown <= 1e-12
    )
    GROUP BY ticker
)
SELECT
    ticker,
    max(drawdown) AS max_drawdown,
    max(date) FILTER (date < trough_date AND close = height) AS peak_date,
    trough_date,
    min(date) FILTER (date > trough_date AND close >= height) AS recovery_date
FROM falls LEFT JOIN troughs USING (ticker)
GROUP BY ticker, trough_date
