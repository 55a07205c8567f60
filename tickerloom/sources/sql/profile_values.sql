-- Per delivery and profile key: its JSON type, and its text if that suits the column.
WITH found AS (
    SELECT
        profile_id, ticker, fetched_at, document IS NOT NULL AS readable, field, kind,
        json_type(document, '$.' || field) AS json_kind,
        json_extract_string(document, '$.' || field) AS raw
    FROM ({profile_documents}), ({profile_keys})
)
SELECT * EXCLUDE (kind, raw),
    CASE WHEN CASE kind
        WHEN 'string' THEN json_kind = 'VARCHAR'
        WHEN 'double' THEN json_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            AND isfinite(try_cast(raw AS DOUBLE))
        WHEN 'bigint' THEN json_kind IN ('BIGINT', 'UBIGINT')
            AND try_cast(raw AS BIGINT) IS NOT NULL
        WHEN 'int' THEN json_kind IN ('BIGINT', 'UBIGINT') AND try_cast(raw AS INTEGER) IS NOT NULL
    END THEN raw END AS value
FROM found
