-- The periods of unchanged sector, industry and country.
WITH marked AS (
    SELECT *,
        [market_sector, industry, market_country] AS class,
        class IS DISTINCT FROM lag(class) OVER (PARTITION BY ticker ORDER BY date) AS starts
    FROM ({profile_history})
), dated AS (
    SELECT *, max(date) FILTER (starts) OVER (PARTITION BY ticker ORDER BY date) AS valid_from
    FROM marked
)
SELECT
    ticker, valid_from,
    lead(valid_from) OVER (PARTITION BY ticker ORDER BY valid_from) AS valid_to,
    market_sector, industry, market_country,
    count(*) AS snapshots
FROM dated
GROUP BY ticker, valid_from, market_sector, industry, market_country
