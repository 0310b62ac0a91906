WITH days AS (
    SELECT start_time::DATE AS day FROM ${trips_classified}
)
SELECT holiday_date, count(day) AS rides
FROM ${observed_holidays}
LEFT JOIN days ON day = holiday_date
WHERE holiday_date BETWEEN (SELECT min(day) FROM days) AND (SELECT max(day) FROM days)
GROUP BY ALL
