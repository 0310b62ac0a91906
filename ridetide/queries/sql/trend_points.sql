SELECT variable, rider_type, x, y
FROM (
    SELECT temp, rhum, wspd, casual_count AS casual, registered_count AS registered FROM ${history}
)
UNPIVOT INCLUDE NULLS (x FOR variable IN (temp, rhum, wspd))
UNPIVOT (y FOR rider_type IN (casual, registered))
