-- The latest line of each series and date.
SELECT series_id, date, value FROM ({dated_macro_lines})
QUALIFY row_number() OVER (PARTITION BY series_id, date ORDER BY fetched_at DESC, obs_id DESC) = 1
