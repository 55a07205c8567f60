-- The bars of the industry funds in use.
SELECT * EXCLUDE (kind) FROM ({proxy_prices}) WHERE kind = 'industry'
