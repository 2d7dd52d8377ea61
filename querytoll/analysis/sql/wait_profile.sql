WITH parts AS (
    SELECT statement_hash, duration_microsec,
           if(lock_wait_duration > 0, least(lock_wait_duration, duration_microsec), 0) AS lock_us,
           least(lock_us + valid_cpu, duration_microsec) AS explained_us
    FROM ($timed_statement_rows)
)
SELECT statement_hash, count(*) AS executions, sum(duration_microsec) / 1000 AS elapsed_ms,
       sum(lock_us) / 1000 AS lock_ms, sum(explained_us - lock_us) / 1000 AS compute_ms,
       sum(duration_microsec - explained_us) / 1000 AS other_ms,
       CASE WHEN lock_ms >= compute_ms AND lock_ms >= other_ms THEN 'locks'
            WHEN compute_ms >= other_ms THEN 'cpu'
            ELSE 'other'
       END AS bound_by
FROM parts
GROUP BY 1
