SELECT
    system_id,
    hour,
    temp,
    atemp,
    rhum,
    wspd,
    NULL::DOUBLE AS coco,
    casual_count::INT AS casual_count,
    registered_count::INT AS registered_count,
    total_rentals::INT AS total_rentals,
    hour_of_day,
    day_of_week,
    is_weekend <> 0 AS is_weekend,
    holiday <> 0 AS holiday,
    workingday <> 0 AS workingday,
    quarter,
    month,
    season,
    season_code::SMALLINT AS season_code,
    time_of_day,
    weather_quality_flag::SMALLINT AS weather_quality_flag,
    weather_source,
    is_imputed_rides <> 0 AS is_imputed_rides,
    run_generated_at
FROM ${latest_runs}
