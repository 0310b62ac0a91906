WITH labelled AS (
    SELECT *, coalesce(trim(lower(member_type), e' \t\r\n'), '') AS label
    FROM ${parsed_trips}
    WHERE start_time IS NOT NULL
)
SELECT
    system_id,
    label,
    rider_class,
    count(*) AS rides,
    count(DISTINCT file_id) AS files,
    count(*) / sum(count(*)) OVER (PARTITION BY system_id) AS share
FROM labelled
GROUP BY system_id, label, rider_class
