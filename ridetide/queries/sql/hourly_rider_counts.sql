SELECT
    system_id,
    hour,
    count(*) FILTER (rider_class = 'casual') AS casual_count,
    count(*) FILTER (rider_class = 'registered') AS registered_count
FROM ${trips_classified}
GROUP BY ALL
