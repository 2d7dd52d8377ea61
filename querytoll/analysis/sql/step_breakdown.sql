WITH entries AS (
    SELECT DISTINCT statement_execution_id, statement_hash, operation, start_time, duration_microsec, is_total
    FROM ($log_rows)
    WHERE statement_execution_id <> 0 AND statement_hash IS NOT NULL
),
complete AS (
    SELECT * FROM entries QUALIFY count(DISTINCT is_total) OVER (PARTITION BY statement_execution_id, statement_hash) = 2
)
SELECT statement_hash, count(DISTINCT statement_execution_id) AS executions,
       sum(if(is_total, duration_microsec, 0)) / 1000 AS total_ms,
       sum(if(operation = 'COMPILE', duration_microsec, 0)) / 1000 AS compile_ms,
       sum(if(operation = 'FETCH', duration_microsec, 0)) / 1000 AS fetch_ms,
       sum(if(is_total OR operation IN ('COMPILE', 'FETCH'), 0, duration_microsec)) / 1000 AS other_steps_ms
FROM complete
GROUP BY ALL
