-- The complete rows of `bars`, which the including query supplies, with the twelve indicators.
WITH steps AS (
    SELECT *,
        lag(close, 1) OVER w AS close_lag_1,
        lag(close, 2) OVER w AS close_lag_2,
        close - lag(close, 5) OVER w AS momentum_5,
        close - lag(close) OVER w AS change,
        close / nullif(lag(close) OVER w, 0) - 1 AS "return"
    FROM bars
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
), rolled AS (
    SELECT *,
        CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS ma20,
        CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS ma50,
        CASE WHEN min(close) OVER w20 < max(close) OVER w20
            THEN stddev_samp(close) OVER w20 END AS sd,
        CASE WHEN count("return") OVER w10 = 10
            THEN stddev_samp("return") OVER w10 END AS volatility,
        CASE WHEN count(change) OVER w14 = 14
            THEN 100 * sum(greatest(change, 0)) OVER w14 / nullif(sum(abs(change)) OVER w14, 0)
        END AS rsi_14
    FROM steps
    WINDOW
        w10 AS (PARTITION BY ticker ORDER BY date ROWS 9 PRECEDING),
        w14 AS (PARTITION BY ticker ORDER BY date ROWS 13 PRECEDING),
        w20 AS (PARTITION BY ticker ORDER BY date ROWS 19 PRECEDING),
        w50 AS (PARTITION BY ticker ORDER BY date ROWS 49 PRECEDING)
), analysed AS (
    SELECT
        ticker, date, open, high, low, close, volume, ma20, ma50,
        ma20 + 2 * sd AS bb_upper,
        ma20 - 2 * sd AS bb_lower,
        (close - bb_lower) / nullif(bb_upper - bb_lower, 0) AS bb_position,
        close - ma20 AS ma20_diff,
        momentum_5, "return", volatility, rsi_14, close_lag_1, close_lag_2
    FROM rolled
)
SELECT * FROM analysed WHERE COLUMNS(*) IS NOT NULL
