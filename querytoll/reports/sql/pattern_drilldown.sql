WITH groups AS (
    SELECT statement_hash, $group_figures
    FROM ($counted_rows)
    WHERE is_total AND host LIKE 'kv1%' AND db_user LIKE 'ETL_%' AND application_source LIKE 'APP:%'
    GROUP BY 1
)
SELECT statement_hash, 'kv1%' AS host, 'ETL_%' AS db_user, 'APP:%' AS app_source, 'any' AS app_user,
       'TOTAL' AS operation, executions, elapsed_ms,
       row_number() OVER (ORDER BY elapsed_ms DESC, statement_hash) AS row_num
FROM groups
