-- Every data line of the CSV downloads, with its status and typed values.
WITH files AS (
    SELECT file_id, ticker,
        regexp_split_to_array(regexp_replace(content, '^' || chr(65279), ''), '\r?\n') AS lines
    FROM bar_files
), numbered AS (
    SELECT
        file_id, ticker,
        [lower(trim(name, ' ')) FOR name IN string_split(lines[1], ',')] AS names,
        generate_subscripts(lines, 1)::INTEGER AS line_no,
        unnest(lines) AS line
    FROM files
), judged AS (
    SELECT *,
        [trim(field, ' ') FOR field IN string_split(line, ',')] AS fields,
        try_cast(fields[1][1:10] AS DATE) AS day,
        CASE
            WHEN len(fields) <> len(names) THEN 'bad_fields'
            WHEN length(fields[1]) >= 10 AND CAST(day AS VARCHAR) = fields[1][1:10] THEN 'ok'
            ELSE 'bad_date'
        END AS status
    FROM numbered
    WHERE line_no > 1 AND line <> ''
), typed AS (
    SELECT *, [
        CASE WHEN status = 'ok'
            AND regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(field AS DOUBLE)) THEN try_cast(field AS DOUBLE)
        END FOR field IN fields[2:]] AS numbers
    FROM judged
    WHERE fields[1] NOT IN ('Ticker', 'Date')
)
SELECT
    file_id, line_no, ticker, status,
    CASE WHEN status = 'ok' THEN day END AS date,
    numbers[list_position(names[2:], 'open')] AS open,
    numbers[list_position(names[2:], 'high')] AS high,
    numbers[list_position(names[2:], 'low')] AS low,
    numbers[list_position(names[2:], 'close')] AS close,
    numbers[list_position(names[2:], 'volume')] AS volume
FROM typed
