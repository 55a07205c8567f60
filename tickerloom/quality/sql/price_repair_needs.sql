-- Per ticker, the actions of an upsert, and whether most of its stored closes moved by one factor.
WITH ratios AS (
    SELECT ticker, date, s.close / c.close AS ratio
    FROM ({clean_stored_prices}) s JOIN ({current_stock_bars}) c USING (ticker, date)
    WHERE s.close > 0 AND c.close > 0
), alike AS (
    SELECT *, quantile_disc(ratio, 0.5) OVER (PARTITION BY ticker) AS factor
    FROM ratios
    WHERE round(ratio, 9) NOT BETWEEN 0.999 AND 1.001
    QUALIFY round(ratio / factor, 9) BETWEEN 0.999 AND 1.001
), moves AS (
    SELECT ticker, factor, count(*) AS moved_bars, max(date) AS moved_until FROM alike GROUP BY ALL
), restated AS (
    SELECT * FROM moves m
    WHERE moved_bars >= 2 AND 2 * moved_bars > (
        SELECT count(*) FROM ratios r WHERE r.ticker = m.ticker AND r.date <= moved_until
    )
), actions AS (
    SELECT ticker,
        count(*) FILTER (action = 'inserted') AS inserted,
        count(*) FILTER (action = 'updated') AS updated,
        count(*) FILTER (action = 'retained') AS retained
    FROM ({upsert_restated_prices})
    GROUP BY ticker
)
SELECT *,
    CASE
        WHEN factor IS NOT NULL THEN 'rebuild'
        WHEN updated > 0 THEN 'upsert'
        WHEN inserted > 0 THEN 'append'
        ELSE 'none'
    END AS need
FROM actions LEFT JOIN restated USING (ticker)
