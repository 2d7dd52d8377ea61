WITH groups AS (SELECT host, conn_id, $group_figures FROM ($counted_rows) WHERE is_total GROUP BY 1, 2)
SELECT host, conn_id, executions, elapsed_ms, srv_per_exec_ms,
       row_number() OVER (ORDER BY executions DESC, host, conn_id) AS row_num
FROM groups
QUALIFY row_num <= 100
