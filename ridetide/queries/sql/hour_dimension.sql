SELECT
    hour,
    hour(hour)::SMALLINT AS hour_of_day,
    (isodow(hour) - 1)::SMALLINT AS day_of_week,
    (isodow(hour) > 5)::TINYINT AS is_weekend,
    month(hour)::SMALLINT AS month,
    ['spring', 'summer', 'fall', 'winter'][(month(hour) + 9) % 12 // 3 + 1] AS season,
    ((month(hour) + 9) % 12 // 3 + 1)::TINYINT AS season_code,
    CASE
        WHEN hour(hour) < 6 OR hour(hour) > 19 THEN 'night'
        WHEN hour(hour) < 10 THEN 'morning_rush'
        WHEN hour(hour) < 16 THEN 'midday'
        ELSE 'evening_rush'
    END AS time_of_day,
    'Q' || quarter(hour) AS quarter,
    (holiday_date IS NOT NULL)::TINYINT AS holiday,
    (isodow(hour) <= 5 AND holiday_date IS NULL)::TINYINT AS workingday
FROM ${year_hours}
LEFT JOIN ${observed_holidays} ON holiday_date = hour::DATE
