WITH figures AS (
    SELECT
        system_id,
        year,
        count(*) AS row_count,
        24 * dayofyear(make_date(year, 12, 31)) AS expected_row_count,
        count(*) - count(DISTINCT hour) AS duplicate_hours,
        4 * count(*) - count(temp) - count(rhum) - count(wspd) - count(atemp) AS missing_values,
        min(temp) AS temp_min,
        max(temp) AS temp_max,
        count(*) FILTER (temp BETWEEN -40 AND 50) = count(*) AS temp_in_range,
        min(rhum) AS rhum_min,
        max(rhum) AS rhum_max,
        count(*) FILTER (rhum BETWEEN 0 AND 100) = count(*) AS rhum_in_range,
        min(wspd) AS wspd_min,
        max(wspd) AS wspd_max,
        count(*) FILTER (wspd >= 0) = count(*) AS wspd_in_range,
        [
            count(*) FILTER (weather_quality_flag = 0),
            count(*) FILTER (weather_quality_flag = 1),
            count(*) FILTER (weather_quality_flag = 2),
            count(*) FILTER (weather_quality_flag = 3)
        ] AS flag_counts
    FROM (SELECT *, year(hour)::INT AS year FROM ${history})
    GROUP BY system_id, year
), warned AS (
    SELECT
        *,
        if(
            row_count = expected_row_count,
            [],
            [printf('Expected %d rows for %d, got %d', expected_row_count, year, row_count)]
        )
        || if(duplicate_hours = 0, [], [printf('Found %d duplicate hours', duplicate_hours)])
        || if(temp_in_range, [], ['temp has values outside expected range'])
        || if(rhum_in_range, [], ['rhum has values outside expected range'])
        || if(wspd_in_range, [], ['wspd has values outside expected range']) AS warnings
    FROM figures
)
SELECT system_id, year, if(len(warnings) = 0, 'pass', 'warn') AS status, * EXCLUDE (system_id, year)
FROM warned
