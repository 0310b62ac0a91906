WITH tallied AS (
    SELECT
        system_id,
        station_id,
        count(file_id) AS files,
        count(file_id) FILTER (start_column IS NULL OR member_column IS NULL) AS unbound_files,
        count(file_id) FILTER (over_limit) AS offending_files
    FROM systems
    LEFT JOIN ${ingest_audit} USING (system_id)
    GROUP BY ALL
)
SELECT
    system_id,
    CASE
        WHEN files = 0 THEN 'no_trip_files'
        WHEN unbound_files > 0 THEN 'unknown_header'
        WHEN offending_files > 0 THEN 'unmapped_riders'
        WHEN station_id IN (SELECT station_id FROM weather_reports) THEN 'ok'
        ELSE 'no_weather'
    END AS status,
    files,
    unbound_files,
    offending_files
FROM tallied
