WITH groups AS (
    SELECT statement_hash, $group_figures
    FROM ($counted_rows)
    WHERE is_total AND memory_size BETWEEN 1073741824 AND 17179869184
    GROUP BY 1
)
SELECT statement_hash, executions, mem_used_gb, mem_per_exec_gb,
       row_number() OVER (ORDER BY mem_used_gb DESC, statement_hash) AS row_num
FROM groups
