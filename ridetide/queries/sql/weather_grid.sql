-- Every station, hour and measure, with its value v and the nearest known values around it.
WITH cells AS (
    SELECT
        station_id,
        hour,
        datediff('hour', TIMESTAMP '2017-01-01', hour) AS t,
        unnest(['temp', 'rhum', 'wspd']) AS measure,
        unnest([temp, rhum, wspd]) AS v
    FROM (SELECT * FROM (SELECT DISTINCT station_id FROM weather_reports), ${year_hours})
    LEFT JOIN ${standing_reports} USING (station_id, hour)
)
SELECT
    *,
    last_value(v IGNORE NULLS) OVER earlier AS v0,
    max(t) FILTER (v IS NOT NULL) OVER earlier AS t0,
    last_value(v IGNORE NULLS) OVER later AS v1,
    min(t) FILTER (v IS NOT NULL) OVER later AS t1,
    median(v) OVER (PARTITION BY station_id, measure) AS middle
FROM cells
WINDOW
    earlier AS (PARTITION BY station_id, measure ORDER BY t),
    later AS (PARTITION BY station_id, measure ORDER BY t DESC)
