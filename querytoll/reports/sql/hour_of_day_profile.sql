WITH groups AS (
    SELECT strftime(start_time, '%H') AS start_time, host, $group_figures FROM ($counted_rows) WHERE is_total GROUP BY 1, 2
)
SELECT start_time, host, executions, elapsed_ms, ela_per_exec_ms, lock_per_exec_ms FROM groups
