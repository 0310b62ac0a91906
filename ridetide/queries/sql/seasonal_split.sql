SELECT
    system_id,
    season,
    row_number() OVER (PARTITION BY system_id ORDER BY min(season_code), season)::INT AS position,
    sum(casual_count)::BIGINT AS total_casual,
    sum(registered_count)::BIGINT AS total_registered,
    sum(total_rentals)::BIGINT AS total_rides,
    round(1000 * total_casual / nullif(total_rides, 0)) / 10 AS casual_pct
FROM hourly_history
GROUP BY system_id, season
