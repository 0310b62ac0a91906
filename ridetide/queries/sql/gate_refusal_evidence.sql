WITH labels AS (
    SELECT file_id, list(label ORDER BY rides DESC, label) AS labels
    FROM (
        SELECT
            file_id,
            coalesce(trim(lower(member_type), e' \t\r\n'), '') AS label,
            count(*) AS rides
        FROM ${parsed_trips}
        WHERE start_time IS NOT NULL AND rider_class = 'other'
        GROUP BY ALL
    )
    GROUP BY file_id
)
SELECT
    file_id,
    f.system_id,
    f.file_name,
    header,
    if(start_column IS NULL, ['start'], []) || if(member_column IS NULL, ['rider'], [])
        AS lacking_columns,
    other / greatest(casual + registered + other, 1) AS other_ratio,
    over_limit,
    coalesce(labels, []) AS unmapped_labels
FROM trip_files f
JOIN ${ingest_audit} USING (file_id)
LEFT JOIN labels USING (file_id)
WHERE over_limit OR start_column IS NULL OR member_column IS NULL
