WITH train AS (
    SELECT * FROM ${indexed_history} WHERE time_index < train_size
), category_counts AS (
    SELECT feature, v, if(feature = 'workingday', try_cast(v AS INT), 0) AS number, count(*) AS n
    FROM (SELECT season, time_of_day, workingday::VARCHAR AS workingday FROM train)
    UNPIVOT INCLUDE NULLS (v FOR feature IN (season, time_of_day, workingday))
    GROUP BY ALL
)
SELECT 'numeric' AS kind, feature, count(*) - count(v) AS null_rows, median(v) AS median
FROM train UNPIVOT INCLUDE NULLS (
    v FOR feature IN (
        temp, atemp, rhum, wspd, hour_of_day, day_of_week, is_weekend, holiday, workingday
    )
)
GROUP BY feature
UNION ALL BY NAME
SELECT
    'categorical' AS kind,
    feature,
    sum(if(v IS NULL, n, 0))::BIGINT AS null_rows,
    first(v ORDER BY n DESC, number, v) FILTER (v IS NOT NULL) AS most_frequent,
    list(v ORDER BY number, v) FILTER (v IS NOT NULL) AS categories
FROM category_counts
GROUP BY feature
