SELECT
    system_id,
    hour_of_day,
    round(10 * sum(total_rentals) / count(*)) / 10 AS avg_total,
    round(10 * sum(casual_count) / count(*)) / 10 AS avg_casual,
    round(10 * sum(registered_count) / count(*)) / 10 AS avg_registered
FROM hourly_history
GROUP BY ALL
