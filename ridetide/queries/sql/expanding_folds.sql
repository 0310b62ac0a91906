WITH placed AS (
    SELECT
        fold,
        hour,
        train_size - (5 - fold) * (train_size // 6) AS fold_start,
        time_index < fold_start AS trains,
        time_index BETWEEN fold_start AND fold_start + train_size // 6 - 1 AS validates
    FROM (SELECT *, unnest(range(5))::INT AS fold FROM ${indexed_history})
)
SELECT
    fold,
    count(DISTINCT hour) FILTER (trains) AS train_hours,
    count(*) FILTER (trains) AS train_rows,
    min(hour) FILTER (validates) AS validation_start,
    max(hour) FILTER (validates) AS validation_end,
    count(DISTINCT hour) FILTER (validates) AS validation_hours,
    count(*) FILTER (validates) AS validation_rows
FROM placed
GROUP BY ALL
