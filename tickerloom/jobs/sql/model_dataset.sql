-- Every labelled bar with every snapshot of its company.
SELECT p.ticker, p.date, close, volume, market_cap, pe_ratio, target_5d
FROM ({load_prices}) p
JOIN ({stock_targets}) t ON t.ticker = p.ticker AND t.date = p.date
JOIN ({load_fundamentals}) f ON f.ticker = p.ticker
