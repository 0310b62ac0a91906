-- The fields of every line of every trip CSV; record 0 is the header.
WITH lines AS (
    SELECT upload_id, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line
    FROM (
        SELECT upload_id, regexp_split_to_array(ltrim(content, chr(65279)), '\r?\n') AS parts
        FROM trip_uploads
        WHERE file_name LIKE '%.csv' AND file_name NOT LIKE '%/%'
    )
)
SELECT
    upload_id,
    row_number() OVER (PARTITION BY upload_id ORDER BY line_no) - 1 AS record,
    [
        nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
        FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
FROM lines
WHERE trim(line, e' \t\r') <> ''
