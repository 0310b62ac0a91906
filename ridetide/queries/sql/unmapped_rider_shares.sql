SELECT
    file_id,
    count(*) - count(start_time) AS invalid_rows,
    count(start_time) AS valid_rows,
    count(start_time) FILTER (rider_class = 'other') AS other_rows,
    other_rows / greatest(valid_rows, 1) AS other_ratio,
    other_rows * 20 > valid_rows AS over_limit
FROM ${parsed_trips}
GROUP BY file_id
