-- Size and date range of the twelve tables after a refresh.
WITH names AS (
    SELECT unnest([
        'prices', 'features', 'targets', 'fundamentals', 'assets', 'macro',
        'sector_prices', 'industry_prices', 'market_prices',
        'etf_features_sector', 'etf_features_industry', 'etf_features_market']) AS table_name
), stored AS (
    SELECT 'prices' AS table_name, ticker, date FROM ({load_prices})
    UNION ALL SELECT 'features', ticker, date FROM ({stock_features})
    UNION ALL SELECT 'targets', ticker, date FROM ({stock_targets})
    UNION ALL SELECT 'fundamentals', ticker, date FROM ({load_fundamentals})
    UNION ALL SELECT 'assets', ticker, updated_at FROM ({load_assets})
    UNION ALL SELECT 'macro', NULL, date FROM ({macro_dataset})
    UNION ALL SELECT kind || '_prices', ticker, date FROM ({proxy_prices})
    UNION ALL SELECT 'etf_features_' || kind, ticker, date FROM ({proxy_features})
)
SELECT
    table_name,
    count(date) AS row_count,
    CASE WHEN table_name <> 'macro' THEN count(DISTINCT ticker) END AS tickers,
    min(date) AS first_date,
    max(date) AS last_date,
    0::BIGINT AS rerun_rows,
    NULL::VARCHAR AS error
FROM names LEFT JOIN stored USING (table_name)
GROUP BY table_name
