WITH groups AS (
    SELECT strftime(time_bucket(to_seconds(7000), start_time, TIMESTAMP '2014-01-01'), '%Y/%m/%d %H:%M:%S') AS start_time,
           $group_figures
    FROM ($counted_rows)
    WHERE is_total
    GROUP BY 1
)
SELECT start_time, executions, elapsed_ms, mem_used_gb, row_number() OVER (ORDER BY start_time DESC) AS row_num
FROM groups
