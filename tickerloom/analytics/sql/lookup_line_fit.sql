-- Each lookup line with its companies' mean fit to its symbol, and to the best one of its lookup.
WITH day_returns AS ({daily_returns}), lines AS (
    SELECT
        kind, line_no, name, nullif(trim(symbol, ' '), '') AS symbol,
        CASE WHEN line_no = min(line_no) OVER (PARTITION BY kind, name) THEN name END AS serves
    FROM (
        SELECT 'sector' AS kind, line_no, sector AS name, etf AS symbol FROM sector_dim
        UNION ALL SELECT 'industry', line_no, industry, etf FROM industry_dim
        UNION ALL SELECT 'market', line_no, market, ticker FROM market_dim
    )
), members AS (
    SELECT
        ticker,
        unnest(['sector', 'industry', 'market']) AS kind,
        unnest([market_sector, industry, market_country]) AS serves
    FROM ({load_assets})
), pairs AS (
    SELECT
        s.ticker, p.ticker AS symbol,
        corr(s.day_return, p.day_return) AS correlation,
        stddev_samp(s.day_return - p.day_return) AS tracking_error
    FROM day_returns s JOIN day_returns p USING (date)
    WHERE s.feed = 'stocks' AND p.feed = 'proxies'
    GROUP BY ALL
    HAVING count(*) >= 60 AND count(DISTINCT s.day_return) > 1 AND count(DISTINCT p.day_return) > 1
), fits AS (
    SELECT
        kind, serves, symbol, count(*) AS measured,
        avg(correlation) AS correlation, avg(tracking_error) AS tracking_error
    FROM members JOIN pairs USING (ticker) SEMI JOIN lines USING (kind, symbol)
    GROUP BY ALL
), bests AS (
    SELECT kind, serves, symbol AS best_symbol, correlation AS best_correlation FROM fits
    QUALIFY row_number()
        OVER (PARTITION BY kind, serves ORDER BY round(correlation, 9) DESC, symbol) = 1
)
SELECT
    kind, line_no, name, symbol,
    (SELECT count(*) FROM members m WHERE m.kind = l.kind AND m.serves = l.serves) AS companies,
    coalesce(measured, 0) AS measured,
    correlation, tracking_error, best_symbol, best_correlation
FROM lines l LEFT JOIN fits USING (kind, serves, symbol) LEFT JOIN bests USING (kind, serves)
