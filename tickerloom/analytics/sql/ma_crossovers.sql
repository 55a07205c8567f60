-- The feature rows on which the short average has changed sides.
SELECT
    ticker, date,
    CASE WHEN ma20 > ma50 THEN 'up' ELSE 'down' END AS direction,
    ma20, ma50, future_return_20d
FROM ({stock_features}) LEFT JOIN ({stock_targets}) USING (ticker, date)
WHERE abs(ma20 - ma50) > 1e-7
QUALIFY direction <> lag(direction) OVER (PARTITION BY ticker ORDER BY date)
