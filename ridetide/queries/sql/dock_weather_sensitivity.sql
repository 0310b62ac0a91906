WITH counts AS (
    SELECT system_id, start_dock_id, hour, count(*) AS rides
    FROM ${parsed_trips}
    WHERE year(hour) = 2017 AND rider_class <> 'other' AND start_dock_id IS NOT NULL
    GROUP BY ALL
), series AS (
    SELECT system_id, start_dock_id, temp, rhum, wspd, coalesce(rides, 0) AS n
    FROM (SELECT DISTINCT system_id, start_dock_id FROM counts)
    JOIN systems USING (system_id)
    JOIN ${interpolated_weather} USING (station_id)
    LEFT JOIN counts USING (system_id, start_dock_id, hour)
)
SELECT
    system_id,
    start_dock_id,
    sum(n)::BIGINT AS rides,
    if(min(temp) < max(temp) AND min(n) < max(n), corr(n, temp), NULL) AS temp_corr,
    if(min(rhum) < max(rhum) AND min(n) < max(n), corr(n, rhum), NULL) AS rhum_corr,
    if(min(wspd) < max(wspd) AND min(n) < max(n), corr(n, wspd), NULL) AS wspd_corr
FROM series
GROUP BY ALL
