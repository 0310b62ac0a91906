WITH expected AS (
    SELECT system_id, unnest(range(new_year, new_year + INTERVAL 1 YEAR, INTERVAL 1 HOUR)) AS hour
    FROM (
        SELECT DISTINCT system_id, date_trunc('year', hour)::TIMESTAMP AS new_year
        FROM hourly_history
    )
), absent AS (
    SELECT *, hour - to_hours(row_number() OVER (PARTITION BY system_id ORDER BY hour)) AS run
    FROM (FROM expected EXCEPT SELECT system_id, date_trunc('hour', hour) FROM hourly_history)
)
SELECT system_id, min(hour) AS gap_start, max(hour) AS gap_end, count(*) AS hours
FROM absent
GROUP BY system_id, year(hour), run
