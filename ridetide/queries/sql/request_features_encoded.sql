WITH learned AS ${training_fill_values},
requests AS (
    SELECT DISTINCT
        request_id,
        [temp, atemp, rhum, wspd, hour_of_day, day_of_week, is_weekend, holiday, workingday] AS xs,
        [season, time_of_day] AS labels
    FROM score_requests
), numbers AS (
    SELECT
        request_id,
        list_position(
            [
                'temp', 'atemp', 'rhum', 'wspd', 'hour_of_day', 'day_of_week',
                'is_weekend', 'holiday', 'workingday'
            ],
            feature
        ) AS place,
        [coalesce(if(isnan(xs[place]), NULL, xs[place]), median, 0)] AS block
    FROM requests, learned
    WHERE kind = 'numeric'
), indicators AS (
    SELECT
        request_id,
        9 + list_position(['season', 'time_of_day'], feature) AS place,
        coalesce(labels[place - 9], most_frequent) AS label,
        categories
    FROM requests, learned
    WHERE feature IN ('season', 'time_of_day')
)
SELECT request_id, flatten(list(block ORDER BY place)) AS features
FROM (
    FROM numbers
    UNION ALL
    SELECT request_id, place, [(c = label)::DOUBLE FOR c IN categories] FROM indicators
)
GROUP BY request_id
