WITH groups AS (
    SELECT statement_hash, error, $group_figures FROM ($counted_rows) WHERE is_total AND error_code <> 0 GROUP BY 1, 2
)
SELECT statement_hash, error, executions, elapsed_ms,
       row_number() OVER (ORDER BY executions DESC, statement_hash, error) AS row_num
FROM groups
