WITH years AS (
    SELECT unnest(range(1900, 2200)) AS y
), fixed AS (
    SELECT make_date(y, m, d) AS day
    FROM years, (VALUES (1, 1), (6, 19), (7, 4), (11, 11), (12, 25)) AS rules (m, d)
    WHERE m <> 6 OR y >= 2021
), floating AS (
    SELECT make_date(y, m, 1) AS month_start, weekday, nth
    -- The last Monday of May is the one before the first Monday of June.
    FROM years, (
        VALUES (1, 1, 3), (2, 1, 3), (6, 1, 0), (9, 1, 1), (10, 1, 2), (11, 4, 4)
    ) AS rules (m, weekday, nth)
    WHERE m <> 1 OR y >= 1986
)
SELECT day + CASE isodow(day) WHEN 6 THEN -1 WHEN 7 THEN 1 ELSE 0 END AS holiday_date FROM fixed
UNION ALL
SELECT month_start + ((weekday - isodow(month_start) + 7) % 7 + 7 * (nth - 1))::INT FROM floating
