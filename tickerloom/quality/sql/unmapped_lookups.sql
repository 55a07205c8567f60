-- The names that give no proxy.
SELECT
    kind, name,
    count(*) AS companies,
    CASE WHEN count(lines) > 0 THEN 'blank_symbol' ELSE 'no_line' END AS reason
FROM ({proxy_links}) p LEFT JOIN ({lookup_symbols}) USING (kind, name)
WHERE name IS NOT NULL AND p.symbol IS NULL
GROUP BY kind, name
