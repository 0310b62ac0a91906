WITH rides AS (
    SELECT system_id, start_dock_id, workingday, hour_of_day, rider_class
    FROM ${parsed_trips}
    JOIN ${hour_dimension} USING (hour)
    WHERE start_dock_id IS NOT NULL
), slots AS (
    SELECT *
    FROM (SELECT DISTINCT system_id, start_dock_id FROM rides),
        (SELECT workingday, hour_of_day, count(*) AS days FROM ${hour_dimension} GROUP BY ALL)
)
SELECT
    system_id,
    start_dock_id,
    workingday,
    hour_of_day,
    count(*) FILTER (rider_class = 'casual') / max(days) AS casual_avg,
    count(*) FILTER (rider_class = 'registered') / max(days) AS registered_avg
FROM slots
LEFT JOIN rides USING (system_id, start_dock_id, workingday, hour_of_day)
GROUP BY ALL
