UNPIVOT (
    SELECT 'hour_of_day' AS axis, hour_of_day::VARCHAR AS label, casual_avg, registered_avg
    FROM ${casual_vs_registered_hourly}
    UNION ALL
    SELECT 'day_label', day_label, casual_avg, registered_avg
    FROM ${casual_vs_registered_by_day}
    WHERE day_label IS NOT NULL
)
ON casual_avg, registered_avg INTO NAME user_type VALUE avg_rentals
