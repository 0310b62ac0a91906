SELECT
    system_id,
    weather_quality_flag::SMALLINT AS weather_quality_flag,
    list_extract(
        ['Observed', 'Interpolated', 'Forward/Backward Fill', 'Median Fill'],
        greatest(weather_quality_flag + 1, 0)
    ) AS description,
    hours,
    round(10000 * hours / sum(hours) OVER (PARTITION BY system_id)) / 100 AS pct_of_year
FROM (SELECT system_id, weather_quality_flag, count(*) AS hours FROM hourly_history GROUP BY ALL)
