SELECT
    system_id,
    hour,
    run_generated_at,
    measure,
    value,
    CASE
        WHEN value IS NULL THEN 'missing'
        WHEN value < lowest THEN 'too_low'
        WHEN value > highest THEN 'too_high'
    END AS reason
FROM ${history} UNPIVOT INCLUDE NULLS (value FOR measure IN (temp, rhum, wspd))
JOIN (
    VALUES ('temp', -40, 50), ('rhum', 0, 100), ('wspd', 0, NULL)
) AS limits (measure, lowest, highest) USING (measure)
WHERE reason IS NOT NULL
