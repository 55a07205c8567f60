-- The indicators of the loaded prices.
WITH bars AS ({load_prices}) SELECT * FROM ({feature_rows})
