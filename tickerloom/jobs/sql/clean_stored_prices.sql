-- The prices table as older loads left it, with NaN and infinities as null.
SELECT
    ticker, date,
    CASE WHEN isfinite(open) THEN open END AS open,
    CASE WHEN isfinite(high) THEN high END AS high,
    CASE WHEN isfinite(low) THEN low END AS low,
    CASE WHEN isfinite(close) THEN close END AS close,
    CASE WHEN isfinite(volume) THEN volume END AS volume
FROM stored_prices
