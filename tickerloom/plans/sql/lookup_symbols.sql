-- Per kind and name, the trimmed symbol on its first lookup line, and its number of lines.
SELECT kind, name, nullif(trim(first(symbol ORDER BY line_no), ' '), '') AS symbol,
    count(*) AS lines
FROM (
    SELECT 'sector' AS kind, line_no, sector AS name, etf AS symbol FROM sector_dim
    UNION ALL SELECT 'industry', line_no, industry, etf FROM industry_dim
    UNION ALL SELECT 'market', line_no, market, ticker FROM market_dim
)
WHERE name IS NOT NULL
GROUP BY kind, name
