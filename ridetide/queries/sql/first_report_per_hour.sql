SELECT
    station_id,
    hour,
    report_time,
    line_no,
    temp,
    rhum,
    wspd,
    count(DISTINCT line_no) OVER (PARTITION BY station_id, hour) AS reports
FROM (SELECT *, date_trunc('hour', report_time) AS hour FROM ${routine_weather_reports})
QUALIFY row_number() OVER (PARTITION BY station_id, hour ORDER BY report_time, line_no) = 1
