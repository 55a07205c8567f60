-- The feed's counts per hour of fetching.
SELECT
    date_trunc('hour', fetched_at) AS hour_start,
    count(*) AS deliveries,
    count(DISTINCT bar_id) AS bars,
    count(DISTINCT ticker) AS tickers,
    count(DISTINCT bar_id) FILTER (CAST(fetched_at AS DATE) > date) AS late_bars,
    count(DISTINCT bar_id) FILTER (ticker IS NULL OR date IS NULL) AS null_keys
FROM price_bars
GROUP BY ALL
