WITH groups AS (
    SELECT time_bucket(INTERVAL 15 MINUTES, start_time) AS slice_start, host, $group_figures
    FROM ($counted_rows)
    WHERE is_total
    GROUP BY 1, 2
)
SELECT slice_start, host, executions, elapsed_ms, cpu_ms, srv_per_exec_ms FROM groups
