WITH groups AS (
    SELECT statement_hash, $group_figures
    FROM ($counted_rows)
    WHERE is_total AND start_time BETWEEN TIMESTAMP '2024-04-03' AND TIMESTAMP '2024-04-05'
    GROUP BY 1
)
SELECT row_number() OVER (ORDER BY elapsed_ms DESC, statement_hash) AS row_num,
       statement_hash, executions, elapsed_ms, ela_per_exec_ms, cpu_ms, sql_len, left(whole_text, 40) AS sql_text
FROM groups
QUALIFY row_num <= 20
