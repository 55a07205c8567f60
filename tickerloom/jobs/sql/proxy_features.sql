-- The indicators of the proxies in use, from three years of bars.
WITH bars AS (
    SELECT * FROM ({current_proxy_bars}) WHERE date BETWEEN DATE '2021-02-01' AND DATE '2024-02-01'
)
SELECT kind, f.* FROM ({feature_rows}) f JOIN ({proxy_symbols}) ON symbol = ticker
