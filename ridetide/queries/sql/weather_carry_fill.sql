SELECT
    station_id,
    hour,
    max(filled) FILTER (measure = 'temp') AS temp,
    max(filled) FILTER (measure = 'rhum') AS rhum,
    max(filled) FILTER (measure = 'wspd') AS wspd,
    max(if(v IS NULL AND filled IS NOT NULL, 2, 0))::TINYINT AS weather_quality_flag
FROM (SELECT *, coalesce(v0, v1) AS filled FROM ${weather_grid})
GROUP BY ALL
