WITH numbers AS (
    SELECT
        station_id,
        line_no,
        trim(report_date, e' \t\r\n') AS time_text,
        [
            try_cast(regexp_replace(reading, '[^0-9.-]', '', 'g') AS DOUBLE)
            FOR reading IN [dry_bulb_temperature, relative_humidity, wind_speed]
        ] AS readings
    FROM weather_reports
    WHERE trim(report_type, e' \t\r\n') = 'FM-15'
)
SELECT
    station_id,
    line_no,
    ${valid_time} AS report_time,
    (readings[1] - 32) * 5 / 9 AS temp,
    readings[2] AS rhum,
    readings[3] * 1.60934 AS wspd
FROM numbers
WHERE report_time IS NOT NULL
