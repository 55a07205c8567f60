-- The final features, marking the keys that the earlier bars did not give.
WITH earlier AS (WITH bars AS ({prices_before_cutoff}) SELECT ticker, date FROM ({feature_rows}))
SELECT f.*, e.ticker IS NULL AS is_new
FROM ({stock_features}) f LEFT JOIN earlier e ON e.ticker = f.ticker AND e.date = f.date
