-- The dates with all three macro values.
SELECT * FROM ({align_macro_series}) WHERE COLUMNS(*) IS NOT NULL
