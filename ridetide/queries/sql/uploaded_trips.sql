SELECT
    upload_id AS file_id,
    0 AS line_no,
    system_id,
    start_raw AS start_date,
    rider_raw AS member_type
FROM ${trip_csv_harmonize}
