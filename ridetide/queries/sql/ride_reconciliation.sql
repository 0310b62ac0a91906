WITH outcomes AS (
    SELECT
        system_id,
        CASE
            WHEN start_time IS NULL THEN 'invalid'
            WHEN year(start_time) <> 2017 THEN 'outside'
            ELSE rider_class
        END AS outcome
    FROM ${parsed_trips}
)
SELECT
    system_id,
    count(*) AS raw_rows,
    count(*) FILTER (outcome = 'invalid') AS invalid_start,
    count(*) FILTER (outcome = 'outside') AS outside_year,
    count(*) FILTER (outcome = 'other') AS other_riders,
    count(*) FILTER (outcome = 'casual') AS casual_count,
    count(*) FILTER (outcome = 'registered') AS registered_count
FROM outcomes
GROUP BY ALL
