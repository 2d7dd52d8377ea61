WITH ranked AS (
    SELECT log_date, statement_hash, count(*) AS executions, sum(duration_microsec) / 1000 AS elapsed_ms,
           row_number() OVER (PARTITION BY log_date ORDER BY sum(duration_microsec) DESC, statement_hash) AS row_num
    FROM ($execution_rows)
    WHERE statement_hash IS NOT NULL
    GROUP BY 1, 2
)
SELECT today.*, day_before.row_num AS previous_row_num
FROM ranked today
LEFT JOIN ranked day_before
       ON day_before.statement_hash = today.statement_hash AND day_before.log_date = today.log_date - 1
WHERE today.row_num <= 10
