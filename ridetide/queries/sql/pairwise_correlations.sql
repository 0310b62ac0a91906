WITH cells AS MATERIALIZED (
    SELECT id, name, v
    FROM (SELECT row_number() OVER () AS id, * FROM ${history}) UNPIVOT INCLUDE NULLS (
        v FOR name IN (
            total_rentals, casual_count, registered_count, temp, rhum, wspd,
            hour_of_day, day_of_week, is_weekend
        )
    )
)
SELECT
    a.name AS x,
    b.name AS y,
    if(min(a.v) < max(a.v) AND min(b.v) < max(b.v), corr(a.v, b.v), NULL) AS r
FROM cells a
JOIN cells b USING (id)
GROUP BY ALL
