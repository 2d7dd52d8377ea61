WITH windowed AS (
    SELECT host, error_code,
           time_bucket(INTERVAL 15 MINUTES, start_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM ($execution_rows)
    WHERE host IS NOT NULL
)
SELECT host, window_start, count(*) AS executions, count(*) FILTER (error_code <> 0) AS failures,
       failures / executions AS failure_share
FROM windowed
GROUP BY 1, 2
HAVING failures >= 3 AND 5 * failures >= executions
