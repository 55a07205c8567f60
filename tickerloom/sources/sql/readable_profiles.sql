-- The readable profiles of watched companies, with their typed columns.
WITH documents AS (
    SELECT profile_id, ticker, fetched_at, map(list(field), list(value)) AS info
    FROM ({profile_values})
    WHERE readable AND ticker IN (SELECT ticker FROM watchlist)
    GROUP BY ALL
)
SELECT
    profile_id, fetched_at, ticker,
    CAST(fetched_at AS DATE) AS date,
    info['longName'] AS company_name,
    info['sector'] AS market_sector,
    info['industry'] AS industry,
    info['country'] AS market_country,
    info['exchange'] AS exchange,
    info['exchangeTimezoneName'] AS exchange_timezone,
    info['region'] AS region,
    info['financialCurrency'] AS financial_currency,
    info['quoteType'] AS asset_type,
    info['recommendationKey'] AS recommendation_key,
    info['recommendationMean']::DOUBLE AS recommendation_mean,
    info['currentPrice']::DOUBLE AS current_price,
    info['targetHighPrice']::DOUBLE AS target_high_price,
    info['targetLowPrice']::DOUBLE AS target_low_price,
    info['targetMeanPrice']::DOUBLE AS target_mean_price,
    info['targetMedianPrice']::DOUBLE AS target_median_price,
    info['marketCap']::BIGINT AS market_cap,
    info['trailingPE']::DOUBLE AS pe_ratio,
    info['auditRisk']::INTEGER AS audit_risk,
    info['boardRisk']::INTEGER AS board_risk,
    info['compensationRisk']::INTEGER AS compensation_risk,
    info['shareHolderRightsRisk']::INTEGER AS shareholder_rights_risk,
    info['overallRisk']::INTEGER AS overall_risk
FROM documents
