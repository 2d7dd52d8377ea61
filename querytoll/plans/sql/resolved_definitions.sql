-- The saved reports with their windows resolved.
WITH tokens AS (
    SELECT report_id, as_of, 'begin' AS side, begin_time AS token, end_time AS other FROM report_definitions
    UNION ALL
    SELECT report_id, as_of, 'end', end_time, begin_time FROM report_definitions
),
parts AS (
    SELECT *,
           '\d{4}/\d\d/\d\d \d\d:\d\d:\d\d' AS shape,
           if(regexp_full_match(token, shape), try_strptime(token, '%Y/%m/%d %H:%M:%S'), NULL) AS own_time,
           if(regexp_full_match(other, shape), try_strptime(other, '%Y/%m/%d %H:%M:%S'), NULL) AS other_time,
           if(regexp_full_match(token, '..[SMHDW]\d+'), try_cast(token[4:] AS DOUBLE), NULL)
               * [1, 60, 3600, 86400, 604800][strpos('SMHDW', token[3])] AS seconds,
           to_seconds(if(seconds < 1e12, seconds, NULL)::BIGINT) AS distance
    FROM tokens
),
bounds AS (
    SELECT report_id, side,
           CASE WHEN token = 'C' THEN as_of
                WHEN token[:2] = 'C-' THEN as_of - distance
                WHEN side = 'begin' AND token = 'MIN' THEN TIMESTAMP '1000-01-01'
                WHEN side = 'begin' AND token[:2] = 'E-' THEN other_time - distance
                WHEN side = 'end' AND token = 'MAX' THEN TIMESTAMP '9999-12-31'
                WHEN side = 'end' AND token[:2] = 'B+' THEN other_time + distance
                ELSE own_time
           END AS bound
    FROM parts
),
windows AS (
    SELECT report_id,
           max(bound) FILTER (side = 'begin') AS window_begin,
           max(bound) FILTER (side = 'end') AS window_end
    FROM bounds
    WHERE year(bound) BETWEEN 1000 AND 9999
    GROUP BY ALL
)
SELECT *, to_seconds(if(timezone = 'UTC', utc_offset_s, 0)) AS shift
FROM report_definitions LEFT JOIN windows USING (report_id)
