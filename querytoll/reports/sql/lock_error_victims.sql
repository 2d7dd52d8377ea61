WITH groups AS (
    SELECT host, app_user, $group_figures
    FROM ($counted_rows)
    WHERE is_total AND error_code = 4101 AND contains(error_text, 'lock')
    GROUP BY 1, 2
)
SELECT host, app_user, executions, elapsed_ms, lock_per_exec_ms FROM groups
