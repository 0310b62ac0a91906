WITH header_cells AS ${upload_header_cells}
SELECT
    upload_id,
    system_id,
    file_name,
    CASE
        WHEN file_name NOT LIKE '%.csv' OR file_name LIKE '%/%' THEN 'skipped'
        WHEN start_column IS NULL OR member_column IS NULL THEN 'unbound'
        ELSE 'bound'
    END AS status,
    start_column,
    member_column
FROM trip_uploads
LEFT JOIN ${header_choices} ON id = upload_id
