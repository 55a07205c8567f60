-- The complete bars of 2020 with their indicators.
WITH bars AS (SELECT * FROM ({load_prices}) WHERE year(date) = 2020)
SELECT * FROM ({analysed_bars})
