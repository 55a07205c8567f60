-- Twenty-session outcomes per sector and macro regime.
SELECT
    market_sector,
    CASE WHEN vix < 20 THEN 'calm' WHEN vix < 30 THEN 'tense' ELSE 'stressed' END AS vix_band,
    interest_rate - inflation > 1e-9 AS real_rate_positive,
    count(*) AS row_count,
    count(DISTINCT date) AS days,
    avg(future_return_20d) AS mean_return_20d,
    avg(target_20d) AS up_share_20d
FROM ({stock_targets}) JOIN ({load_assets}) USING (ticker) JOIN ({daily_macro}) USING (date)
WHERE market_sector <> '' AND inflation + interest_rate + vix IS NOT NULL
GROUP BY ALL
