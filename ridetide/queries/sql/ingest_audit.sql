WITH header_cells AS (
    SELECT file_id AS id, generate_subscripts(header, 1) AS place, unnest(header) AS name
    FROM trip_files
), tallied AS (
    SELECT
        f.file_id,
        f.system_id,
        file_name,
        start_column,
        member_column,
        count(*) FILTER (rider_class = 'casual') AS casual,
        count(*) FILTER (rider_class = 'registered') AS registered,
        count(*) FILTER (rider_class = 'other') AS other,
        greatest(count(rider_class), 1) AS rides
    FROM trip_files f
    LEFT JOIN ${header_choices} h ON h.id = f.file_id
    LEFT JOIN ${trips_classified} t ON t.file_id = f.file_id
    GROUP BY ALL
)
SELECT
    * EXCLUDE (rides),
    round_even(other * 1000000 / rides, 0) / 1000000 AS other_ratio,
    other * 20 > rides AS over_limit
FROM tallied
