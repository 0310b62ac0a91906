SELECT
    system_id,
    variable,
    if(min(x) < max(x), nullif(corr(casual_count, x), 'NaN'), NULL) AS casual_corr,
    if(min(x) < max(x), nullif(corr(registered_count, x), 'NaN'), NULL) AS registered_corr,
    if(min(x) < max(x), nullif(corr(total_rentals, x), 'NaN'), NULL) AS total_corr,
    if(min(x) < max(x), regr_slope(casual_count, x), NULL) AS casual_slope,
    if(min(x) < max(x), regr_slope(registered_count, x), NULL) AS registered_slope
FROM ${hourly_master} UNPIVOT (x FOR variable IN (temp, rhum, wspd))
GROUP BY ALL
