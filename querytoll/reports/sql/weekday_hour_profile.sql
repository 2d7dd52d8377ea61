WITH groups AS (
    SELECT upper(strftime(start_time, '%a %H')) AS start_time, db_user, $group_figures
    FROM ($counted_rows)
    WHERE is_total
    GROUP BY 1, 2
)
SELECT start_time, db_user, executions, elapsed_ms, cpu_ms FROM groups
