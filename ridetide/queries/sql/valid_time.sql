-- The wall-clock time written in the column time_text, or null.
CASE
    WHEN regexp_full_match(
        time_text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?'
    ) AND time_text NOT LIKE '0000%'
        THEN try_cast(left(time_text, 26) AS TIMESTAMP)
    WHEN regexp_full_match(time_text, '\d\d?/\d\d?/\d{4} ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
        AND time_text NOT LIKE '%/0000 %'
        THEN try_strptime(time_text, ['%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S'])
END
