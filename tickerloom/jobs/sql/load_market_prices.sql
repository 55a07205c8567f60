-- The bars of the country indices in use.
SELECT * EXCLUDE (kind) FROM ({proxy_prices}) WHERE kind = 'market'
