SELECT
    station_id,
    measure,
    min(hour) AS gap_start,
    max(hour) AS gap_end,
    count(*) AS hours,
    CASE
        WHEN t0 IS NULL AND t1 IS NULL THEN 'whole_year'
        WHEN t0 IS NULL THEN 'leading'
        WHEN t1 IS NULL THEN 'trailing'
        ELSE 'inner'
    END AS kind
FROM ${weather_grid}
WHERE v IS NULL
GROUP BY station_id, measure, t0, t1
