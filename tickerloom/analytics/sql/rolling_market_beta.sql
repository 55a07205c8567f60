-- Beta and correlation over each stock's last 60 paired returns.
SELECT
    ticker, date, market_index,
    CASE WHEN min(index_return) OVER w < max(index_return) OVER w
        THEN regr_slope(stock_return, index_return) OVER w
    END AS beta,
    CASE WHEN beta IS NOT NULL AND min(stock_return) OVER w < max(stock_return) OVER w
        THEN corr(stock_return, index_return) OVER w
    END AS correlation
FROM ({paired_returns})
WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS 59 PRECEDING)
QUALIFY count(*) OVER w = 60
