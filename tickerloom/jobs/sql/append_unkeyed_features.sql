-- The proxy indicators of an earlier and of the usual run date, repeats kept.
WITH bars AS (
    SELECT * FROM ({current_proxy_bars}) WHERE date BETWEEN DATE '2020-12-01' AND DATE '2023-12-01'
)
SELECT kind, f.* FROM ({feature_rows}) f JOIN ({proxy_symbols}) ON symbol = ticker
UNION ALL
SELECT * FROM ({proxy_features})
