-- Every ordered pair of competitors with enough common, varying returns.
WITH moves AS (
    SELECT ticker, industry, date, day_return
    FROM ({daily_returns}) JOIN ({load_assets}) USING (ticker)
    WHERE feed = 'stocks' AND industry <> ''
)
SELECT
    a.ticker,
    b.ticker AS peer,
    a.industry,
    count(*) AS common_days,
    corr(a.day_return, b.day_return) AS correlation
FROM moves a JOIN moves b ON b.industry = a.industry AND b.date = a.date AND b.ticker <> a.ticker
GROUP BY ALL
HAVING count(*) >= 60
    AND min(a.day_return) < max(a.day_return) AND min(b.day_return) < max(b.day_return)
