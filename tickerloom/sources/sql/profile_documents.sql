-- Each profile delivery once, with its document if that is one JSON object.
SELECT DISTINCT
    profile_id, ticker, fetched_at,
    CASE WHEN json_valid(info) AND regexp_matches(info, '^\s*[{]') THEN info END AS document
FROM company_profiles
