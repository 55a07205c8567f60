-- Outcomes per year and band of RSI.
SELECT
    year(date)::INTEGER AS year,
    least(floor(round(rsi_14, 6) / 10) * 10, 90)::INTEGER AS rsi_from,
    count(*) AS row_count,
    avg(target_5d) AS up_share_5d,
    avg(target_20d) AS up_share_20d,
    avg(future_return_5d) AS mean_return_5d,
    avg(future_return_20d) AS mean_return_20d
FROM ({labelled_examples})
GROUP BY ALL
