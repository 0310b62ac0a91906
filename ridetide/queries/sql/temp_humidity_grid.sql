WITH binned AS (
    SELECT
        system_id,
        floor(temp / 5)::BIGINT * 5 AS temp_bin,
        floor(rhum / 10)::BIGINT * 10 AS rhum_bin,
        total_rentals
    FROM ${history}
    WHERE temp IS NOT NULL AND rhum IS NOT NULL
), temps AS (
    SELECT system_id, unnest(generate_series(min(temp_bin), max(temp_bin), 5)) AS temp_bin
    FROM binned
    GROUP BY system_id
), humidities AS (
    SELECT system_id, unnest(generate_series(min(rhum_bin), max(rhum_bin), 10)) AS rhum_bin
    FROM binned
    GROUP BY system_id
)
SELECT system_id, temp_bin, rhum_bin, count(total_rentals) AS hours, avg(total_rentals) AS avg_total
FROM temps
JOIN humidities USING (system_id)
LEFT JOIN binned USING (system_id, temp_bin, rhum_bin)
GROUP BY ALL
