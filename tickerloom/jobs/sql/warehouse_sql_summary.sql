-- Monthly activity and label balance by sector.
SELECT
    market_sector,
    date_trunc('month', date)::DATE AS month,
    count(DISTINCT ticker) AS tickers,
    count(*) AS bars,
    sum(volume) AS total_volume,
    count(target_5d) AS labelled,
    avg(target_5d) AS up_share
FROM ({load_prices})
LEFT JOIN ({stock_targets}) USING (ticker, date)
LEFT JOIN ({load_assets}) USING (ticker)
GROUP BY ALL
