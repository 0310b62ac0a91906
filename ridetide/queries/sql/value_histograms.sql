WITH ranges AS (
    SELECT
        column_name,
        bins,
        min(v) - if(min(v) = max(v), 0.5, 0) AS lo,
        max(v) + if(min(v) = max(v), 0.5, 0) AS hi
    FROM ${charted_values}
    GROUP BY ALL
), binned AS (
    SELECT column_name, v, least(floor(bins * (v - lo) / (hi - lo)), bins - 1)::INT AS bin
    FROM ${charted_values}
    JOIN ranges USING (column_name, bins)
)
SELECT
    column_name,
    bin,
    lo + (hi - lo) * bin / bins AS lower_edge,
    lo + (hi - lo) * (bin + 1) / bins AS upper_edge,
    count(v) AS hours
FROM (SELECT *, unnest(range(bins))::INT AS bin FROM ranges)
LEFT JOIN binned USING (column_name, bin)
GROUP BY ALL
