-- The first five rows of the training table, with its shape.
SELECT
    CAST(row_number() OVER (ORDER BY ticker, date) AS INTEGER) AS position,
    *,
    count(*) OVER () AS total_rows,
    23 AS total_columns
FROM ({training_dataset})
QUALIFY position <= 5
