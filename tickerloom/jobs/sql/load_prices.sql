-- The watched stocks' current bars of the study period.
SELECT * FROM ({current_stock_bars})
WHERE ticker IN (SELECT ticker FROM watchlist) AND year(date) BETWEEN 2020 AND 2023
