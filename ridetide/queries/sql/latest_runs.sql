SELECT *
FROM ${history}
QUALIFY row_number() OVER (PARTITION BY system_id, hour ORDER BY run_generated_at DESC) = 1
