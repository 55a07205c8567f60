-- The latest readable profile of each watched company, with its proxies.
WITH symbols AS ({lookup_symbols})
SELECT
    p.* EXCLUDE (profile_id, fetched_at, date),
    s.symbol AS sector_etf, i.symbol AS industry_etf, m.symbol AS market_index,
    p.date AS updated_at
FROM ({readable_profiles}) p
LEFT JOIN symbols s ON s.kind = 'sector' AND s.name = p.market_sector
LEFT JOIN symbols i ON i.kind = 'industry' AND i.name = p.industry
LEFT JOIN symbols m ON m.kind = 'market' AND m.name = p.market_country
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, profile_id DESC) = 1
