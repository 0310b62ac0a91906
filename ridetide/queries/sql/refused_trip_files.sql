WITH trips AS ${uploaded_trips},
headers AS (
    SELECT upload_id, [coalesce(f, '') FOR f IN fields] AS header
    FROM ${upload_records}
    WHERE record = 0
)
SELECT
    upload_id,
    system_id,
    file_name,
    if(status = 'unbound', 'unknown_header', 'unmapped_riders') AS reason,
    header,
    coalesce(round_even(other_rows * 1000000 / valid_rows, 0), 0) / 1000000 AS other_ratio
FROM ${trip_header_binding}
LEFT JOIN headers USING (upload_id)
LEFT JOIN ${unmapped_rider_shares} ON file_id = upload_id
WHERE status = 'unbound' OR over_limit
