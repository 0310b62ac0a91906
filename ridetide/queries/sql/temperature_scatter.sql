SELECT
    system_id,
    hour,
    season,
    temp,
    total_rentals,
    ['< 0°C', '0–10°C', '10–20°C', '20–30°C', '≥ 30°C'][${temperature_band_number}] AS temp_band
FROM ${history}
