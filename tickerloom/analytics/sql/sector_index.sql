-- Capitalisation-weighted returns per sector and currency, compounded from 100.
SELECT
    market_sector, financial_currency, r.date,
    count(*) AS stocks,
    sum(day_return * market_cap) / sum(market_cap) AS index_return,
    100 * product(1 + index_return)
        OVER (PARTITION BY market_sector, financial_currency ORDER BY r.date)
        AS index_level
FROM ({daily_returns}) r
ASOF JOIN ({profile_history}) p ON p.ticker = r.ticker AND p.date < r.date
WHERE feed = 'stocks' AND market_sector <> '' AND financial_currency <> '' AND market_cap > 0
GROUP BY market_sector, financial_currency, r.date
