-- Each price-earnings ratio against the others of its industry.
SELECT
    ticker, industry, pe_ratio,
    count(*) OVER peers AS peers,
    avg(pe_ratio) OVER peers AS peer_mean,
    CASE WHEN min(pe_ratio) OVER peers < max(pe_ratio) OVER peers
        THEN (pe_ratio - peer_mean) / stddev_samp(pe_ratio) OVER peers
    END AS z_score,
    median(pe_ratio) OVER (PARTITION BY industry) AS industry_median
FROM ({load_assets})
WHERE pe_ratio > 0 AND industry <> ''
WINDOW peers AS (
    PARTITION BY industry ORDER BY ticker
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
