WITH groups AS (
    SELECT strftime(utc_time, '%Y/%m/%d %H') AS start_time, $group_figures
    FROM (SELECT *, start_time - INTERVAL 2 HOURS AS utc_time FROM ($counted_rows))
    WHERE is_total AND utc_time BETWEEN TIMESTAMP '2024-03-29 09:30:00' AND TIMESTAMP '2024-04-05 09:30:00'
    GROUP BY 1
)
SELECT start_time, executions, elapsed_ms, cpu_ms, row_number() OVER (ORDER BY start_time DESC) AS row_num
FROM groups
