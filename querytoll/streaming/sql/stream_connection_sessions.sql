WITH marked AS (
    SELECT host, connection_id, start_time, duration_microsec, error_code,
           start_time > lag(start_time) OVER (PARTITION BY host, connection_id ORDER BY start_time) + INTERVAL 30 MINUTES
               AS follows_pause
    FROM ($execution_rows)
    WHERE host IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY host, connection_id ORDER BY start_time) AS pauses
    FROM marked
)
SELECT host, connection_id, min(start_time) AS first_start, max(start_time) AS last_start, count(*) AS executions,
       sum(duration_microsec) / 1000 AS elapsed_ms, count(*) FILTER (error_code <> 0) AS failures
FROM numbered
GROUP BY host, connection_id, pauses
