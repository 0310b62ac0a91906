SELECT
    *,
    ${valid_time} AS start_time,
    date_trunc('hour', start_time) AS hour,
    CASE
        WHEN lower(member_type) LIKE '%casual%' THEN 'casual'
        WHEN regexp_matches(lower(member_type), 'member|registered|subscriber') THEN 'registered'
        ELSE 'other'
    END AS rider_class
FROM (SELECT *, trim(start_date, e' \t\r\n') AS time_text FROM trips)
