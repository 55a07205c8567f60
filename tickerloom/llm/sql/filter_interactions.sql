-- What each of the five standard filters removes from each source, at each step of each order.
WITH texts AS (
    SELECT
        doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT
        part,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic,
        [letter FOR letter IN [
            CASE WHEN len(words) < 200 THEN 'A' END,
            CASE WHEN 100 * list_unique(words) < 50 * len(words) THEN 'B' END,
            CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body) THEN 'C' END,
            CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
            CASE WHEN rank() OVER (PARTITION BY body ORDER BY doc_id NULLS LAST) > 1 THEN 'E' END
        ] IF letter IS NOT NULL] AS failed
    FROM texts
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), steps AS (
    SELECT [a.letter, b.letter, c.letter, d.letter, e.letter] AS turns, step
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) AS numbers(step)
    WHERE list_unique(turns) = 5
), outcomes AS (
    SELECT
        *,
        list_contains(failed, turns[step]) AS fails,
        list_has_any(failed, turns[:step - 1]) AS is_gone
    FROM judged, steps
), counted AS (
    SELECT
        part, array_to_string(turns, '') AS filter_order, step::INTEGER AS step,
        count(*) FILTER (NOT is_gone AND NOT fails) AS kept,
        count(*) FILTER (NOT is_gone AND fails) AS removed,
        count(*) FILTER (is_gone AND fails) AS redundant,
        count(*) FILTER (fails AND len(failed) = 1) AS unique_fails,
        count(*) FILTER (NOT is_gone AND fails AND good) AS good_lost,
        count(*) FILTER (NOT is_gone AND fails AND toxic) AS toxic_lost,
        turns[outcomes.step] AS letter
    FROM outcomes
    GROUP BY ALL
)
SELECT
    * EXCLUDE letter,
    sum(removed) OVER (PARTITION BY part, letter)::BIGINT AS shapley,
    letter AS "filter"
FROM counted
