-- Every feature row with the fundamentals and macro values known on its date.
SELECT
    f.*, market_cap, pe_ratio, inflation, interest_rate, vix,
    future_return_5d, future_return_20d, target_5d, target_20d,
    s.date AS fundamentals_date
FROM ({stock_features}) f
ASOF LEFT JOIN ({load_fundamentals}) s ON s.ticker = f.ticker AND s.date <= f.date
LEFT JOIN ({daily_macro}) m ON m.date = f.date
LEFT JOIN ({stock_targets}) t ON t.ticker = f.ticker AND t.date = f.date
