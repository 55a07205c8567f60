-- Changes of the mean rating, with the label of the next session within a week.
WITH changes AS (
    SELECT
        ticker, date,
        lag(recommendation_mean) OVER (PARTITION BY ticker ORDER BY date) AS old_mean,
        recommendation_mean AS new_mean,
        CASE WHEN new_mean < old_mean THEN 'upgrade' ELSE 'downgrade' END AS direction
    FROM ({profile_history})
    WHERE recommendation_mean IS NOT NULL
    QUALIFY old_mean <> new_mean
), entries AS (
    SELECT c.*, min(p.date) AS entry_date
    FROM changes c
    LEFT JOIN ({load_prices}) p ON p.ticker = c.ticker AND p.date > c.date AND p.date <= c.date + 7
    GROUP BY ALL
)
SELECT e.*, future_return_20d
FROM entries e LEFT JOIN ({stock_targets}) t ON t.ticker = e.ticker AND t.date = entry_date
