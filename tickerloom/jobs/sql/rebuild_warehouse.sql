-- Per ticker, its rows before a rebuild and in the rebuilt tables.
SELECT
    ticker,
    count(*) FILTER (source = 'old') AS old_rows,
    count(*) FILTER (source = 'prices') AS price_rows,
    count(*) FILTER (source = 'features') AS feature_rows,
    count(*) FILTER (source = 'targets') AS target_rows,
    count(*) FILTER (source = 'model') AS model_rows,
    sum(close) AS close_sum
FROM (
    SELECT 'prices' AS source, ticker, close FROM ({load_prices})
    UNION ALL SELECT 'old', ticker, NULL FROM stored_prices
    UNION ALL SELECT 'features', ticker, NULL FROM ({stock_features})
    UNION ALL SELECT 'targets', ticker, NULL FROM ({stock_targets})
    UNION ALL SELECT 'model', ticker, NULL FROM ({model_dataset})
)
GROUP BY ticker
