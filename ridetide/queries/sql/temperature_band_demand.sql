SELECT
    system_id,
    ['< 0 C', '0–10 C', '10–20 C', '20–30 C', '>= 30 C'][band] AS temp_band,
    row_number() OVER (PARTITION BY system_id ORDER BY band)::INT AS position,
    count(*) AS hours,
    round(10 * sum(total_rentals) / hours) / 10 AS avg_total,
    round(10 * sum(casual_count) / hours) / 10 AS avg_casual,
    round(10 * sum(registered_count) / hours) / 10 AS avg_registered
FROM (SELECT *, ${temperature_band_number} AS band FROM ${history})
GROUP BY system_id, band
