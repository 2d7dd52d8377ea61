WITH groups AS (
    SELECT statement_hash, parameters AS bind_values, $group_figures FROM ($counted_rows) WHERE is_total GROUP BY 1, 2
)
SELECT statement_hash, bind_values, executions, elapsed_ms, rec_per_exec,
       row_number() OVER (ORDER BY elapsed_ms DESC, statement_hash, bind_values) AS row_num
FROM groups
