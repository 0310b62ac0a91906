SELECT
    system_id,
    time_of_day,
    coalesce(title, time_of_day) AS day_part,
    place AS position,
    avg(total_rentals) FILTER (holiday <> 1 AND is_weekend <> 1) AS weekday,
    avg(total_rentals) FILTER (holiday <> 1 AND is_weekend = 1) AS weekend,
    avg(total_rentals) FILTER (holiday = 1) AS holiday
FROM hourly_history
LEFT JOIN (
    VALUES
        ('morning_rush', 'Morning Rush', 1),
        ('midday', 'Midday', 2),
        ('evening_rush', 'Evening Rush', 3),
        ('night', 'Night', 4)
) AS parts (time_of_day, title, place) USING (time_of_day)
GROUP BY ALL
