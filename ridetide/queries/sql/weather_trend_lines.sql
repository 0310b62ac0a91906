SELECT
    variable,
    rider_type,
    count(x) AS n,
    if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
    if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept
FROM ${trend_points}
GROUP BY ALL
