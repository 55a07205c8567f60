-- The stored rows, and the current bars of all other keys.
SELECT *, 'stored' AS origin FROM ({clean_stored_prices})
UNION ALL
SELECT *, 'appended' FROM ({current_stock_bars}) ANTI JOIN stored_prices USING (ticker, date)
