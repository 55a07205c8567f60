-- The deliveries by the state of each profile field.
SELECT
    field,
    count(*) FILTER (NOT readable) AS unreadable,
    count(*) FILTER (readable AND coalesce(json_kind, 'NULL') = 'NULL') AS absent,
    count(value) AS valid,
    count(*) FILTER (json_kind <> 'NULL' AND value IS NULL) AS ill_typed
FROM ({profile_keys}) LEFT JOIN ({profile_values}) USING (field)
GROUP BY field
