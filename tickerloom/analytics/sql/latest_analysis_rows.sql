-- Each stock's last ten analysed bars.
SELECT
    ticker, date,
    CAST(row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS INTEGER) AS recency,
    * EXCLUDE (ticker, date)
FROM ({stock_analysis})
QUALIFY recency <= 10
