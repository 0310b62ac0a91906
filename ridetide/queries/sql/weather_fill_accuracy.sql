WITH known AS (
    SELECT
        station_id,
        measure,
        v,
        median(v) OVER (
            series ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
        ) AS median_of_others,
        coalesce(lag(v) OVER series, lead(v) OVER series) AS nearest,
        lead(v) OVER series AS v_after,
        (t - lag(t) OVER series) / (lead(t) OVER series - lag(t) OVER series) AS way
    FROM ${weather_grid}
    WHERE v IS NOT NULL
    WINDOW series AS (PARTITION BY station_id, measure ORDER BY t)
)
SELECT
    station_id,
    measure,
    count(nearest) AS hours,
    avg(abs(coalesce(nearest * (1 - way) + v_after * way, nearest) - v)) AS interpolation_mae,
    avg(abs(nearest - v)) AS carry_mae,
    avg(abs(median_of_others - v)) AS median_mae
FROM known
GROUP BY ALL
