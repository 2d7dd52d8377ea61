WITH groups AS (
    SELECT statement_hash, operation, $group_figures
    FROM ($counted_rows)
    WHERE contains('COMPILE,FETCH,EXECUTE_DDL', operation)
    GROUP BY 1, 2
)
SELECT statement_hash, operation, executions, elapsed_ms, rec_per_exec,
       row_number() OVER (ORDER BY elapsed_ms DESC, statement_hash, operation) AS row_num
FROM groups
