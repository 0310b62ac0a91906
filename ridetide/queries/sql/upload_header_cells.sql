SELECT upload_id AS id, generate_subscripts(fields, 1) AS place, unnest(fields) AS name
FROM ${upload_records}
WHERE record = 0
