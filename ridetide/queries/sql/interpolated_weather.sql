SELECT
    station_id,
    hour,
    max(filled) FILTER (measure = 'temp') AS temp,
    max(filled) FILTER (measure = 'rhum') AS rhum,
    max(filled) FILTER (measure = 'wspd') AS wspd,
    max(CASE WHEN middle IS NULL THEN 3 WHEN v IS NULL THEN 1 ELSE 0 END)::TINYINT
        AS weather_quality_flag
FROM (
    SELECT *, coalesce(v, (v1 - v0) / (t1 - t0) * (t - t0) + v0, v0, v1, 0) AS filled
    FROM ${weather_grid}
)
GROUP BY ALL
