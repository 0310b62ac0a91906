SELECT
    system_id,
    row_number() OVER (
        PARTITION BY system_id ORDER BY total_rentals DESC, hour, run_generated_at DESC
    )::INT AS position,
    hour,
    total_rentals,
    casual_count,
    registered_count,
    temp,
    time_of_day,
    if(is_weekend = 0, 'Weekday', 'Weekend') AS day_type
FROM ${history}
QUALIFY position <= 10
