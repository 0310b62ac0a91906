WITH hourly_history AS (
    SELECT system_id, hour FROM ${trips_classified} WHERE year(hour) = 2017
)
SELECT * FROM ${missing_hours} WHERE hours > 12
UNION ALL
SELECT system_id, TIMESTAMP '2017-01-01 00:00', TIMESTAMP '2017-12-31 23:00', 8760
FROM systems ANTI JOIN hourly_history USING (system_id)
