SELECT
    system_id,
    month,
    sum(total_rentals)::BIGINT AS total_rides,
    round(10 * total_rides / count(*)) / 10 AS avg_hourly_rides,
    sum(casual_count)::BIGINT AS casual_rides,
    sum(registered_count)::BIGINT AS registered_rides
FROM hourly_history
GROUP BY system_id, month
