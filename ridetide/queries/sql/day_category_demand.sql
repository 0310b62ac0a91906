WITH means AS (
    SELECT
        system_id,
        if(holiday <> 0, 'Holiday', if(workingday <> 0, 'Working Day', 'Weekend')) AS day_category,
        count(*) AS hours,
        round(10 * sum(total_rentals) / count(*)) / 10 AS avg_total,
        round(10 * sum(casual_count) / count(*)) / 10 AS avg_casual,
        round(10 * sum(registered_count) / count(*)) / 10 AS avg_registered
    FROM hourly_history
    GROUP BY ALL
)
SELECT
    system_id,
    day_category,
    row_number() OVER (PARTITION BY system_id ORDER BY -avg_total, day_category)::INT AS position,
    * EXCLUDE (system_id, day_category)
FROM means
