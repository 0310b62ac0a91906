WITH fits AS (
    SELECT
        l.*,
        min(x) AS lo,
        max(x) AS hi,
        avg(x) AS m,
        regr_sxx(y, x) AS sxx,
        sum((y - intercept - slope * x) ** 2) AS residual_squares
    FROM ${weather_trend_lines} l
    JOIN ${trend_points} USING (variable, rider_type)
    WHERE n >= 3 AND slope IS NOT NULL
    GROUP BY ALL
), points AS (
    SELECT
        *,
        lo + (hi - lo) * point / 99 AS x,
        intercept + slope * x AS fit,
        1.96 * sqrt(residual_squares / (n - 2)) * sqrt(1 / n + (x - m) ** 2 / sxx) AS half
    FROM (SELECT *, unnest(range(100))::INT AS point FROM fits)
)
SELECT variable, rider_type, point, x, fit, fit - half AS band_low, fit + half AS band_high
FROM points
