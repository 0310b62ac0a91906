WITH places AS (
    SELECT
        upload_id,
        system_id,
        max(place) FILTER (name = start_column) AS start_place,
        max(place) FILTER (name = member_column) AS rider_place
    FROM ${trip_header_binding}
    JOIN ${upload_header_cells} ON id = upload_id
    WHERE status = 'bound'
    GROUP BY ALL
)
SELECT upload_id, system_id, fields[start_place] AS start_raw, fields[rider_place] AS rider_raw
FROM places
JOIN ${upload_records} USING (upload_id)
WHERE record > 0
