WITH groups AS (SELECT host, operation, $group_figures FROM ($counted_rows) GROUP BY 1, 2)
SELECT host, operation, executions, elapsed_ms, mem_used_gb,
       row_number() OVER (ORDER BY mem_used_gb DESC NULLS LAST, host, operation) AS row_num
FROM groups
