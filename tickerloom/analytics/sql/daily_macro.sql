-- For each calendar day, the latest macro values published by then.
SELECT
    d.date,
    arg_max(inflation, s.date) FILTER (s.date <= d.date - 45) AS inflation,
    arg_max(interest_rate, s.date) FILTER (s.date <= d.date - 45) AS interest_rate,
    arg_max(vix, s.date) AS vix
FROM (
    SELECT unnest(generate_series(DATE '2019-02-01', DATE '2024-02-01', INTERVAL 1 DAY))::DATE
        AS date
) d
LEFT JOIN ({align_macro_series}) s ON s.date <= d.date
GROUP BY d.date
