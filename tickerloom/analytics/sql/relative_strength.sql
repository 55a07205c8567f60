-- A stock's return over 20 traded bars, less that of each proxy between the same dates.
WITH spans AS (
    SELECT
        ticker, date, sector_etf, industry_etf, market_index,
        lag(date, 20) OVER w AS start_date,
        close / lag(close, 20) OVER w - 1 AS stock_return
    FROM ({current_stock_bars}) JOIN ({load_assets}) USING (ticker)
    WHERE close > 0
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
    QUALIFY start_date IS NOT NULL
), closes AS (
    SELECT * FROM ({current_proxy_bars}) WHERE close > 0
), excesses AS (
    SELECT s.*,
        CASE WHEN s.date - e.date <= 7 AND s.start_date - b.date <= 7
            THEN stock_return - (e.close / b.close - 1)
        END AS excess
    FROM (
        SELECT *, unnest([1, 2, 3]) AS kind,
            unnest([sector_etf, industry_etf, market_index]) AS symbol
        FROM spans
    ) s
    ASOF LEFT JOIN closes b ON b.ticker = symbol AND b.date <= s.start_date
    ASOF LEFT JOIN closes e ON e.ticker = symbol AND e.date <= s.date
)
SELECT
    ticker, date, start_date, stock_return,
    max(excess) FILTER (kind = 1) AS sector_excess,
    max(excess) FILTER (kind = 2) AS industry_excess,
    max(excess) FILTER (kind = 3) AS market_excess
FROM excesses
GROUP BY ALL
