-- The three macro series on every date that any of them has.
SELECT date, inflation, interest_rate, vix
FROM ({inflation_yoy})
FULL JOIN (
    SELECT date, value AS interest_rate FROM ({macro_observations}) WHERE series_id = 'FEDFUNDS'
) USING (date)
FULL JOIN (
    SELECT date, close AS vix FROM ({current_proxy_bars})
    WHERE ticker = '^VIX' AND date BETWEEN DATE '2019-02-01' AND DATE '2024-02-01'
) USING (date)
