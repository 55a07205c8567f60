-- The current bars, and the stored rows of all other keys.
WITH fed AS ({current_stock_bars}), stored AS ({clean_stored_prices})
SELECT fed.*,
    CASE
        WHEN stored.ticker IS NULL THEN 'inserted'
        WHEN fed IS NOT DISTINCT FROM stored THEN 'unchanged'
        ELSE 'updated'
    END AS action
FROM fed LEFT JOIN stored ON stored.ticker = fed.ticker AND stored.date = fed.date
UNION ALL
SELECT *, 'retained' FROM stored ANTI JOIN fed USING (ticker, date)
