-- The differences between the labels of the earlier bars and the final ones.
WITH earlier AS (WITH bars AS ({prices_before_cutoff}) SELECT * FROM ({target_rows}))
SELECT
    ticker, date,
    CASE
        WHEN e.target_5d IS NULL THEN 'inserted'
        WHEN t.target_5d IS NULL THEN 'deleted'
        WHEN e.target_5d <> t.target_5d OR e.target_20d <> t.target_20d
            OR abs(e.future_return_5d - t.future_return_5d) > 1e-11
            OR abs(e.future_return_20d - t.future_return_20d) > 1e-11 THEN 'updated'
    END AS action,
    t.future_return_5d, t.future_return_20d, t.target_5d, t.target_20d
FROM ({stock_targets}) t FULL JOIN earlier e USING (ticker, date)
WHERE action IS NOT NULL
