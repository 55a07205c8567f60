-- The first delivery of each stock and date that stood 25 percent above its open.
SELECT
    ticker, date,
    fetched_at AS alerted_at,
    open, close,
    close / open - 1 AS gain,
    CASE WHEN market_cap > 0 THEN market_cap < 3e9 END AS small_cap
FROM ({clean_deliveries}) LEFT JOIN ({load_assets}) USING (ticker)
WHERE feed = 'stocks' AND ticker IS NOT NULL AND date IS NOT NULL
    AND open > 0 AND close > 0 AND round(gain, 9) >= 0.25
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at, bar_id) = 1
