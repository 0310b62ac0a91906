SELECT
    c.*,
    count(*) FILTER (rider_class <> 'other') AS total_rentals,
    (count(rider_class) = 0)::TINYINT AS is_imputed_rides
FROM ${hour_dimension} c
LEFT JOIN ${trips_classified} t ON t.hour = c.hour
GROUP BY ALL
