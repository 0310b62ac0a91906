WITH both_sides AS (
    SELECT *, false AS is_request FROM ${indexed_history} WHERE time_index < train_size
    UNION ALL BY NAME
    SELECT DISTINCT *, true AS is_request FROM score_requests
), numbers AS (
    SELECT feature, is_request, if(isnan(v), NULL, v) AS v
    FROM both_sides UNPIVOT INCLUDE NULLS (
        v FOR feature IN (
            temp, atemp, rhum, wspd, hour_of_day, day_of_week, is_weekend, holiday, workingday
        )
    )
), checks AS (
    SELECT
        feature,
        is_request,
        v IS NOT NULL AS given,
        v BETWEEN min(v) FILTER (NOT is_request) OVER (PARTITION BY feature)
            AND max(v) FILTER (NOT is_request) OVER (PARTITION BY feature) AS known
    FROM numbers
    UNION ALL
    SELECT
        feature,
        is_request,
        v IS NOT NULL,
        bool_or(NOT is_request) OVER (PARTITION BY feature, v)
    FROM both_sides UNPIVOT INCLUDE NULLS (v FOR feature IN (season, time_of_day))
)
SELECT
    feature,
    count(*) AS requests,
    count(*) FILTER (NOT given) AS missing,
    count(*) FILTER (given AND known IS NOT TRUE) AS unfamiliar
FROM checks
WHERE is_request
GROUP BY feature
