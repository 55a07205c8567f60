-- The profile keys of interest, with the type of their column.
SELECT 'string' AS kind, unnest([
    'longName', 'sector', 'industry', 'country', 'exchange', 'exchangeTimezoneName', 'region',
    'financialCurrency', 'quoteType', 'recommendationKey']) AS field
UNION ALL SELECT 'double', unnest([
    'recommendationMean', 'currentPrice', 'targetHighPrice', 'targetLowPrice',
    'targetMeanPrice', 'targetMedianPrice', 'trailingPE'])
UNION ALL SELECT 'bigint', 'marketCap'
UNION ALL SELECT 'int', unnest([
    'auditRisk', 'boardRisk', 'compensationRisk', 'shareHolderRightsRisk', 'overallRisk'])
