-- The price index and its change over twelve observations.
SELECT
    date,
    value AS inflation_index,
    100 * (value / nullif(lag(value, 12) OVER (ORDER BY date), 0) - 1) AS inflation
FROM ({macro_observations})
WHERE series_id = 'CPIAUCSL'
