-- Companies by the upside of their mean price target, within their sector.
SELECT
    ticker, market_sector, current_price, target_mean_price, recommendation_key,
    target_mean_price / current_price - 1 AS upside,
    (row_number() OVER (PARTITION BY market_sector ORDER BY round(upside, 9) DESC, ticker))::INTEGER
        AS sector_rank
FROM ({load_assets})
WHERE market_sector <> '' AND current_price > 0 AND target_mean_price > 0
