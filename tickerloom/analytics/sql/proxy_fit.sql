-- How closely each stock's daily returns agree with those of each of its proxies.
WITH day_returns AS ({daily_returns}), links AS (
    SELECT
        ticker,
        unnest(['sector', 'industry', 'market']) AS kind,
        unnest([sector_etf, industry_etf, market_index]) AS symbol
    FROM ({load_assets})
), paired AS (
    SELECT
        l.ticker, kind, s.day_return AS own, p.day_return AS theirs,
        rank() OVER (link ORDER BY own) - rank() OVER (link ORDER BY own DESC) AS own_rank,
        rank() OVER (link ORDER BY theirs) - rank() OVER (link ORDER BY theirs DESC) AS their_rank
    FROM links l
    JOIN day_returns s ON s.feed = 'stocks' AND s.ticker = l.ticker
    JOIN day_returns p ON p.feed = 'proxies' AND p.ticker = symbol AND p.date = s.date
    WINDOW link AS (PARTITION BY l.ticker, kind)
)
SELECT
    ticker, kind, symbol,
    count(own) AS common_days,
    nullif(corr(own, theirs), 'NaN') AS correlation,
    nullif(corr(own_rank, their_rank), 'NaN') AS rank_correlation,
    stddev_samp(own - theirs) AS tracking_error,
    CASE
        WHEN symbol NOT IN (SELECT ticker FROM day_returns WHERE feed = 'proxies')
            THEN 'no_proxy_returns'
        WHEN common_days < 60 THEN 'few_common_days'
        WHEN rank_correlation IS NULL THEN 'constant_returns'
        WHEN rank_correlation < 0.3 THEN 'poor'
        ELSE 'good'
    END AS status
FROM links LEFT JOIN paired USING (ticker, kind)
WHERE symbol IS NOT NULL
GROUP BY ticker, kind, symbol
