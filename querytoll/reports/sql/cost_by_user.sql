WITH groups AS (SELECT app_user, db_user, $group_figures FROM ($counted_rows) WHERE is_total GROUP BY 1, 2)
SELECT app_user, db_user, executions, elapsed_ms, cpu_ms, cpu_per_exec_ms,
       row_number() OVER (ORDER BY cpu_ms DESC, app_user, db_user) AS row_num
FROM groups
