-- Pearson's correlation of the mean ranks of indicator and outcome, per date.
WITH readings AS (
    SELECT date, indicator, round(value, 8) AS x, round(future_return_5d, 8) AS y
    FROM ({labelled_examples}) UNPIVOT (value FOR indicator IN (
        ma20, ma50, bb_upper, bb_lower, bb_position, ma20_diff,
        momentum_5, "return", volatility, rsi_14, close_lag_1, close_lag_2))
), ranked AS (
    SELECT date, indicator,
        rank() OVER (PARTITION BY date, indicator ORDER BY x)
            + (count(*) OVER (PARTITION BY date, indicator, x) - 1) / 2 AS x_rank,
        rank() OVER (PARTITION BY date, indicator ORDER BY y)
            + (count(*) OVER (PARTITION BY date, indicator, y) - 1) / 2 AS y_rank
    FROM readings
)
SELECT
    date, indicator,
    count(*) AS stocks,
    CASE WHEN min(x_rank) < max(x_rank) AND min(y_rank) < max(y_rank)
        THEN corr(x_rank, y_rank)
    END AS rank_correlation
FROM ranked
GROUP BY date, indicator
HAVING count(*) >= 3
