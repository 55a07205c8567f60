-- Each price target beside the stock's return over the next 365 days.
WITH bars AS (SELECT ticker, date, close FROM ({current_stock_bars}) WHERE close > 0), judged AS (
    SELECT p.*, b.close AS base,
        target_mean_price / current_price - 1 AS implied_return,
        l.close / b.close - 1 AS actual_return
    FROM ({profile_history}) p
    ASOF JOIN bars b ON b.ticker = p.ticker AND b.date <= p.date
    ASOF JOIN bars l ON l.ticker = p.ticker AND l.date <= p.date + 365
    WHERE current_price > 0 AND target_mean_price > 0
        AND b.date >= p.date - 7 AND l.date >= p.date + 358
)
SELECT
    ticker, date, implied_return, actual_return,
    CASE WHEN target_low_price IS NOT NULL AND target_high_price IS NOT NULL THEN actual_return
        BETWEEN target_low_price / current_price - 1 - 1e-9
        AND target_high_price / current_price - 1 + 1e-9
    END AS in_range,
    (
        SELECT min(b.date) FROM bars b
        WHERE b.ticker = j.ticker AND b.date BETWEEN j.date + 1 AND j.date + 365 AND if(
            target_mean_price < current_price,
            b.close / base - 1 <= implied_return + 1e-9,
            b.close / base - 1 >= implied_return - 1e-9
        )
    ) AS reached_on
FROM judged j
