-- Daily bars rolled up to calendar months.
WITH months AS (
    SELECT
        ticker,
        date_trunc('month', date)::DATE AS month,
        count(*) AS sessions,
        arg_min(open, date) AS open,
        max(high) AS high,
        min(low) AS low,
        arg_max(close, date) AS close,
        sum(volume) AS volume
    FROM ({current_stock_bars})
    GROUP BY ALL
)
SELECT m.*, m.close / nullif(p.close, 0) - 1 AS month_return
FROM months m LEFT JOIN months p ON p.ticker = m.ticker AND p.month = m.month - INTERVAL 1 MONTH
