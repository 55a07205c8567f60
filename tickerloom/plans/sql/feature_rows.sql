-- The feature table of `bars`, which the including query supplies.
SELECT * EXCLUDE (open, high, low, close, volume) FROM ({analysed_bars})
