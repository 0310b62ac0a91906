-- The stored hourly table with NaN as null.
SELECT * REPLACE (
    if(isnan(temp), NULL, temp) AS temp,
    if(isnan(rhum), NULL, rhum) AS rhum,
    if(isnan(wspd), NULL, wspd) AS wspd,
    if(isnan(atemp), NULL, atemp) AS atemp
)
FROM hourly_history
