WITH groups AS (
    SELECT start_second AS start_time, host, conn_id, statement_hash, $group_figures
    FROM ($counted_rows)
    WHERE is_total AND duration_microsec >= 60000000
    GROUP BY 1, 2, 3, 4
)
SELECT start_time, host, conn_id, statement_hash, executions, elapsed_ms, lock_per_exec_ms, cpu_per_exec_ms,
       row_number() OVER (ORDER BY elapsed_ms DESC, start_time, host, conn_id, statement_hash) AS row_num
FROM groups
