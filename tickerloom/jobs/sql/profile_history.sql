-- The first readable profile of each watched company and day.
SELECT * EXCLUDE (profile_id, fetched_at) FROM ({readable_profiles})
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at, profile_id) = 1
