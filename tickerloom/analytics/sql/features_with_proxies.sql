-- Each feature row with four indicators of each of its proxies.
WITH proxies AS ({proxy_features})
SELECT
    f.*, sector_etf, industry_etf, market_index,
    s."return" AS sector_return, s.volatility AS sector_volatility,
    s.rsi_14 AS sector_rsi_14, s.bb_position AS sector_bb_position,
    i."return" AS industry_return, i.volatility AS industry_volatility,
    i.rsi_14 AS industry_rsi_14, i.bb_position AS industry_bb_position,
    m."return" AS market_return, m.volatility AS market_volatility,
    m.rsi_14 AS market_rsi_14, m.bb_position AS market_bb_position
FROM ({stock_features}) f
LEFT JOIN ({load_assets}) a ON a.ticker = f.ticker
LEFT JOIN proxies s ON s.kind = 'sector' AND s.ticker = sector_etf AND s.date = f.date
LEFT JOIN proxies i ON i.kind = 'industry' AND i.ticker = industry_etf AND i.date = f.date
LEFT JOIN proxies m ON m.kind = 'market' AND m.ticker = market_index AND m.date = f.date
