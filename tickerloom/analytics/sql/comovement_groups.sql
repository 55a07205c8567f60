-- The companies that each one reaches through chains of strong correlations.
WITH RECURSIVE linked AS (
    SELECT ticker, peer FROM ({industry_correlations}) WHERE round(correlation, 9) >= 0.6
), reached AS (
    SELECT ticker, ticker AS member FROM ({load_assets})
    UNION
    SELECT r.ticker, l.peer FROM reached r JOIN linked l ON l.ticker = r.member
)
SELECT
    ticker,
    min(member) AS group_id,
    count(*) AS group_size,
    (SELECT count(*) FROM linked WHERE linked.ticker = reached.ticker) AS links
FROM reached
GROUP BY ticker
