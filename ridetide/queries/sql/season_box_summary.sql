WITH boxes AS (
    SELECT
        season,
        quantile_cont(total_rentals, 0.25) AS q1,
        quantile_cont(total_rentals, 0.5) AS median,
        quantile_cont(total_rentals, 0.75) AS q3
    FROM hourly_history
    GROUP BY ALL
), marked AS (
    SELECT *, total_rentals BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM hourly_history
    JOIN boxes USING (season)
)
SELECT
    season,
    list_position(['spring', 'summer', 'fall', 'winter'], season) AS position,
    count(*) AS hours,
    q1,
    median,
    q3,
    min(total_rentals) FILTER (inside) AS whisker_low,
    max(total_rentals) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS outliers
FROM marked
GROUP BY ALL
