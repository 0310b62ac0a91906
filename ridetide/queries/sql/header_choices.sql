-- The start and rider column of each id in the table header_cells (id, place, name).
SELECT
    id,
    first(name ORDER BY start_rank, place DESC) FILTER (start_rank > 0) AS start_column,
    first(name ORDER BY rider_rank, place DESC) FILTER (rider_rank > 0) AS member_column
FROM (
    SELECT
        *,
        regexp_replace(lower(name), '[^\pL\pN]', '', 'g') AS reduced,
        list_position(['starttime', 'startdate', 'startedat'], reduced) AS start_rank,
        list_position(['membertype', 'usertype', 'ridertype'], reduced) AS rider_rank
    FROM header_cells
)
GROUP BY id
