-- The symbols in use, with their number of companies.
SELECT kind, symbol, count(*) AS companies, count(*) OVER (PARTITION BY kind) AS kind_symbols
FROM ({proxy_links})
WHERE symbol IS NOT NULL
GROUP BY kind, symbol
