-- The key figures of each company.
WITH histories AS (
    SELECT ticker, max(date) AS last_date, list(close ORDER BY date DESC) AS closes
    FROM ({load_prices})
    WHERE close > 0
    GROUP BY ticker
), readings AS (
    SELECT * FROM ({stock_features}) QUALIFY date = max(date) OVER (PARTITION BY ticker)
)
SELECT
    ticker, company_name, a.market_sector, last_date,
    closes[1] AS close,
    closes[1] / closes[21] - 1 AS return_20d,
    closes[1] / closes[253] - 1 AS return_252d,
    list_max(closes[1:252]) AS high_252d,
    list_min(closes[1:252]) AS low_252d,
    rsi_14, bb_position, volatility, a.pe_ratio,
    peer_mean AS peer_mean_pe,
    upside, overall_risk
FROM ({load_assets}) a
LEFT JOIN histories USING (ticker)
LEFT JOIN readings USING (ticker)
LEFT JOIN ({peer_pe_comparison}) USING (ticker)
LEFT JOIN ({analyst_upside_ranking}) USING (ticker)
