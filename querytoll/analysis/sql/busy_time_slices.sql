WITH pieces AS (
    SELECT *, unnest(range(time_bucket(INTERVAL 15 MINUTES, start_time), end_time, INTERVAL 15 MINUTES)) AS slice_start
    FROM ($execution_spans)
)
SELECT host, slice_start, count(*) AS running_executions,
       sum(epoch_us(least(end_time, slice_start + INTERVAL 15 MINUTES)) - epoch_us(greatest(start_time, slice_start)))
           / 1000 AS busy_ms,
       busy_ms / 900000 AS mean_running
FROM pieces
GROUP BY 1, 2
