-- The deliveries that break a rule.
SELECT DISTINCT
    bar_id, ticker, date,
    concat_ws(',',
        CASE WHEN ticker IS NULL OR date IS NULL THEN 'null_key' END,
        CASE WHEN list_count([open, high, low, close, volume]) < 5 THEN 'missing_value' END,
        CASE WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'bad_price' END,
        CASE WHEN volume < 0 THEN 'bad_volume' END,
        CASE WHEN high < open OR high < low OR high < close OR low > open OR low > close
            THEN 'bad_range' END
    ) AS reasons
FROM ({clean_deliveries})
WHERE feed = 'stocks' AND reasons <> ''
