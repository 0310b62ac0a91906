WITH rides AS (
    SELECT system_id, hour(hour) AS hour_of_day, rider_class
    FROM ${trips_classified}
    WHERE year(hour) = 2017
)
SELECT
    system_id,
    hour_of_day::SMALLINT AS hour_of_day,
    round(10 * count(*) FILTER (rider_class <> 'other') / 365) / 10 AS avg_total,
    round(10 * count(*) FILTER (rider_class = 'casual') / 365) / 10 AS avg_casual,
    round(10 * count(*) FILTER (rider_class = 'registered') / 365) / 10 AS avg_registered
FROM (SELECT system_id, unnest(range(24)) AS hour_of_day FROM rides GROUP BY system_id)
LEFT JOIN rides USING (system_id, hour_of_day)
GROUP BY ALL
