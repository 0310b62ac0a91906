-- One row for every numeric cell of the stored hourly table.
SELECT column_name, v
FROM (
    SELECT COLUMNS(
        * EXCLUDE (system_id, hour, weather_source, season, time_of_day, quarter, run_generated_at)
    )::DOUBLE
    FROM ${history}
) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
