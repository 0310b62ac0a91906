SELECT
    system_id,
    hour_of_day,
    unnest(['Casual Count', 'Registered Count']) AS measure_name,
    unnest([avg(casual_count), avg(registered_count)]) AS avg_rentals
FROM hourly_history
GROUP BY system_id, hour_of_day
