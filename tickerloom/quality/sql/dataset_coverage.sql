-- Per year and column of the training table, its filled rows, range and mean.
WITH numbers AS (
    SELECT year(date)::INTEGER AS year, COLUMNS(* EXCLUDE (ticker, date))::DOUBLE
    FROM ({training_dataset})
)
SELECT
    year, column_name,
    count(*) AS row_count,
    count(value) AS filled,
    min(value) AS min_value,
    max(value) AS max_value,
    avg(value) AS mean_value
FROM numbers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (year))))
GROUP BY year, column_name
