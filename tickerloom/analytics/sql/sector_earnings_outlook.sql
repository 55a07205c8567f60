-- Implied earnings per sector, currency and year, with their growth and its damped continuation.
WITH kept AS (
    SELECT ticker, market_sector, financial_currency, year(date)::INTEGER AS year,
        market_cap / pe_ratio AS implied
    FROM ({profile_history})
    QUALIFY row_number() OVER (PARTITION BY ticker, year ORDER BY date DESC) = 1
        AND market_cap > 0 AND pe_ratio > 0 AND market_sector <> '' AND financial_currency <> ''
), before AS (
    SELECT * EXCLUDE (year, implied), year + 1 AS year, implied AS earlier FROM kept
)
SELECT
    market_sector, financial_currency, year,
    count(*) AS companies,
    sum(implied) AS earnings,
    count(earlier) AS matched,
    sum(implied) FILTER (earlier IS NOT NULL) / sum(earlier) - 1 AS growth,
    exp(0.5 * sum(greatest(least(coalesce(ln(implied / earlier), 0), 0.5), -0.5))
        / (count(earlier) + 10)) - 1 AS next_growth
FROM kept LEFT JOIN before USING (ticker, market_sector, financial_currency, year)
GROUP BY ALL
