-- Risers, fallers and typical readings per sector and date.
SELECT
    market_sector, date,
    count(*) AS stocks,
    count(*) FILTER ("return" > 0) AS advancers,
    count(*) FILTER ("return" < 0) AS decliners,
    count(*) FILTER (ma20_diff > 1e-7) AS above_ma20,
    avg(rsi_14) AS mean_rsi,
    median("return") AS median_return
FROM ({stock_features}) JOIN ({load_assets}) USING (ticker)
WHERE market_sector <> ''
GROUP BY ALL
