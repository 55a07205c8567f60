-- Three rows per company: the kind, the name that was looked up and the symbol found.
SELECT
    unnest(['sector', 'industry', 'market']) AS kind,
    unnest([market_sector, industry, market_country]) AS name,
    unnest([sector_etf, industry_etf, market_index]) AS symbol
FROM ({load_assets})
