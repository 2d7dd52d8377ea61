WITH groups AS (
    SELECT upper(strftime(start_time, '%Y/%m/%d (%a)')) AS start_time, application_source AS app_source, $group_figures
    FROM ($counted_rows)
    WHERE is_total
    GROUP BY 1, 2
)
SELECT start_time, app_source, executions, elapsed_ms, cpu_ms FROM groups
