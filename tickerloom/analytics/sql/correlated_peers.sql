-- Each stock's five best pairs.
SELECT *,
    (row_number() OVER (PARTITION BY ticker ORDER BY round(correlation, 9) DESC, peer))::INTEGER
        AS peer_rank
FROM ({industry_correlations})
QUALIFY peer_rank <= 5
