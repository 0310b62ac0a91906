SELECT column_name, v, if(column_name = 'total_rentals', 60, 40) AS bins
FROM ${history_values}
WHERE column_name IN ('total_rentals', 'temp', 'rhum', 'wspd') AND v IS NOT NULL
