-- Shares of each industry's capitalisation at the quarter ends.
WITH quarters AS (
    SELECT unnest(generate_series(DATE '2020-04-01', DATE '2024-01-01', INTERVAL 3 MONTH))::DATE - 1
        AS quarter_end
), standing AS (
    SELECT ticker, quarter_end, industry, financial_currency, market_cap
    FROM quarters JOIN ({profile_history}) ON date BETWEEN quarter_end - 365 AND quarter_end
    QUALIFY row_number() OVER (PARTITION BY ticker, quarter_end ORDER BY date DESC) = 1
), shares AS (
    SELECT *,
        market_cap / sum(market_cap) OVER (PARTITION BY quarter_end, industry, financial_currency)
            AS cap_share
    FROM standing
    WHERE market_cap > 0 AND industry <> '' AND financial_currency <> ''
)
SELECT s.*, s.cap_share - p.cap_share AS share_change
FROM shares s
LEFT JOIN shares p
    ON p.ticker = s.ticker AND p.industry = s.industry
        AND p.financial_currency = s.financial_currency
    AND p.quarter_end = date_trunc('quarter', s.quarter_end)::DATE - 1
