WITH rides AS (FROM ${parsed_trips} WHERE start_time IS NOT NULL),
events AS (
    SELECT system_id, start_dock_id AS dock_id, start_time AS moment, -1 AS step FROM rides
    UNION ALL
    SELECT system_id, end_dock_id, start_time + to_seconds(duration_s), 1
    FROM rides
    WHERE duration_s >= 0
), balances AS (
    SELECT
        *,
        moment::DATE AS day,
        sum(step) OVER (PARTITION BY system_id, dock_id, day ORDER BY moment)::BIGINT AS balance
    FROM events
    WHERE dock_id IS NOT NULL
)
SELECT
    system_id,
    dock_id,
    day,
    count(*) FILTER (step < 0) AS departures,
    count(*) FILTER (step > 0) AS arrivals,
    arrivals - departures AS net_flow,
    greatest(-min(balance), 0) AS bikes_needed,
    greatest(max(balance), 0) AS slots_needed,
    first(moment ORDER BY balance, moment) FILTER (balance < 0) AS emptiest_at,
    first(moment ORDER BY balance DESC, moment) FILTER (balance > 0) AS fullest_at
FROM balances
GROUP BY system_id, dock_id, day
