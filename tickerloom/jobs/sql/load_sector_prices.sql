-- The bars of the sector funds in use.
SELECT * EXCLUDE (kind) FROM ({proxy_prices}) WHERE kind = 'sector'
