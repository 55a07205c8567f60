-- Size and valuation in each daily snapshot.
SELECT ticker, date, CAST(market_cap AS DOUBLE) AS market_cap, pe_ratio FROM ({profile_history})
