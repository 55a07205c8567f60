-- The fetch days on which most of a ticker's earlier closes moved by one factor.
WITH daily AS (
    SELECT ticker, date, CAST(fetched_at AS DATE) AS restated_on, close
    FROM ({clean_deliveries})
    WHERE feed = 'stocks' AND ticker IS NOT NULL AND date IS NOT NULL
    QUALIFY close > 0 AND row_number() OVER (
        PARTITION BY ticker, date, restated_on ORDER BY fetched_at DESC, bar_id DESC
    ) = 1
), changes AS (
    SELECT *, close / lag(close) OVER (PARTITION BY ticker, date ORDER BY restated_on) AS ratio
    FROM daily
    QUALIFY ratio <> 1
), alike AS (
    SELECT *, quantile_disc(ratio, 0.5) OVER (PARTITION BY ticker, restated_on) AS factor
    FROM changes
    QUALIFY round(ratio / factor, 9) BETWEEN 0.999 AND 1.001
), moves AS (
    SELECT ticker, restated_on,
        count(*) AS bars, min(date) AS first_date, max(date) AS last_date, factor
    FROM alike
    GROUP BY ALL
)
SELECT m.*, count(DISTINCT d.date) AS history_bars
FROM moves m
JOIN daily d ON d.ticker = m.ticker AND d.date <= last_date AND d.restated_on < m.restated_on
GROUP BY ALL
HAVING bars >= 2 AND 2 * bars > history_bars
