WITH boxes AS (
    SELECT system_id, season, quantile_cont(total_rentals, [0.25, 0.75]) AS q
    FROM hourly_history
    GROUP BY ALL
), fences AS (
    SELECT
        system_id,
        season,
        unnest(['low', 'high']) AS side,
        unnest([q[1] - 1.5 * (q[2] - q[1]), q[2] + 1.5 * (q[2] - q[1])]) AS fence
    FROM boxes
)
SELECT system_id, season, hour, total_rentals, side, fence
FROM hourly_history
JOIN fences USING (system_id, season)
WHERE if(side = 'low', total_rentals < fence, total_rentals > fence)
