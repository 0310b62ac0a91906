SELECT data_set, system_id, count(*) AS row_count, sum(shown) AS value_sum
FROM (
    SELECT 'day_type_crosstab', system_id, list_sum([weekday, weekend, holiday])
    FROM ${day_type_crosstab}
    UNION ALL SELECT 'rider_type_by_hour', system_id, avg_rentals FROM ${rider_type_by_hour}
    UNION ALL SELECT 'temp_humidity_grid', system_id, avg_total FROM ${temp_humidity_grid}
    UNION ALL SELECT 'temperature_scatter', system_id, total_rentals FROM ${temperature_scatter}
) AS extracts (data_set, system_id, shown)
GROUP BY ALL
