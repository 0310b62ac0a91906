WITH shapes AS (
    SELECT column_name, min(v) AS lo, max(v) AS hi, stddev_samp(v) * pow(count(*), -0.2) AS h
    FROM ${charted_values}
    GROUP BY ALL
), points AS (
    SELECT *, lo + (hi - lo) * point / 199 AS x
    FROM (SELECT *, unnest(range(200))::INT AS point FROM shapes WHERE lo < hi)
), curves AS (
    SELECT
        column_name,
        point,
        x,
        sum(n * exp(-0.5 * ((x - v) / h) ** 2) / h / sqrt(2 * pi()) * (hi - lo) / bins) AS height
    FROM points
    JOIN (SELECT *, count(*) AS n FROM ${charted_values} GROUP BY ALL) USING (column_name)
    GROUP BY ALL
)
SELECT column_name, point, x, if(height < 1e-9, 0, height) AS density FROM curves
