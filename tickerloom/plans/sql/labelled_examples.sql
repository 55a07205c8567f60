-- The feature rows that have labels.
SELECT * FROM ({stock_features}) JOIN ({stock_targets}) USING (ticker, date)
