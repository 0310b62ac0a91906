SELECT
    d.*,
    casual_count + registered_count AS total_rentals,
    report_time IS NOT NULL AS has_report,
    temp,
    rhum,
    wspd
FROM ${hourly_rider_counts} d
LEFT JOIN systems USING (system_id)
LEFT JOIN ${standing_reports} USING (station_id, hour)
WHERE year(hour) = 2017
