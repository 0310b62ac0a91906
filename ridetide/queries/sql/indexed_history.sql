SELECT
    *,
    dense_rank() OVER (ORDER BY hour) - 1 AS time_index,
    count(DISTINCT hour) OVER () * 4 // 5 AS train_size
FROM ${history}
