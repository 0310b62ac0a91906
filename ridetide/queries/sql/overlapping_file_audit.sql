WITH rides AS (
    SELECT DISTINCT system_id, start_time, start_dock_id, bike_number, file_id FROM ${parsed_trips}
)
SELECT
    system_id,
    a.file_id AS file_a,
    b.file_id AS file_b,
    count(*) AS shared_rides,
    min(start_time) AS first_start,
    max(start_time) AS last_start
FROM rides a
JOIN rides b USING (system_id, start_time, start_dock_id, bike_number)
WHERE a.file_id < b.file_id
GROUP BY ALL
