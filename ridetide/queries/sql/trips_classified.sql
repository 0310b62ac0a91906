SELECT file_id, line_no, system_id, start_time, hour, rider_class
FROM ${parsed_trips}
WHERE start_time IS NOT NULL
