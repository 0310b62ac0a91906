SELECT
    system_id,
    time_of_day,
    day_type,
    row_number() OVER (
        PARTITION BY system_id
        ORDER BY
            list_position(['morning_rush', 'midday', 'evening_rush'], time_of_day) NULLS LAST,
            day_type,
            time_of_day
    )::INT AS position,
    round(10 * sum(total_rentals) / count(*)) / 10 AS avg_total,
    count(*) AS hours
FROM (SELECT *, if(is_weekend = 0, 'Weekday', 'Weekend') AS day_type FROM hourly_history)
GROUP BY system_id, time_of_day, day_type
