-- The macro lines whose date is a real day, typed.
SELECT
    obs_id, series_id, fetched_at,
    try_cast(m.date AS DATE) AS date,
    CASE WHEN regexp_full_match(m.value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(m.value AS DOUBLE)) THEN try_cast(m.value AS DOUBLE)
    END AS value
FROM macro_series m
WHERE length(m.date) = 10 AND CAST(try_cast(m.date AS DATE) AS VARCHAR) = m.date
