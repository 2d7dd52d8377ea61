WITH groups AS (
    SELECT conn_id, host, start_second AS start_time, statement_hash, operation, $group_figures
    FROM ($counted_rows)
    WHERE connection_id IN (SELECT conn_id FROM report_definitions WHERE conn_id <> -1)
    GROUP BY 1, 2, 3, 4, 5
)
SELECT conn_id, host, start_time, statement_hash, operation, executions, elapsed_ms, srv_per_exec_ms,
       row_number() OVER (PARTITION BY conn_id ORDER BY start_time DESC, host, statement_hash, operation) AS row_num
FROM groups
