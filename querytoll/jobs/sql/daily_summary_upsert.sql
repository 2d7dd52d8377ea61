SELECT log_date, statement_hash, count(*) AS executions, sum(duration_microsec) / 1000 AS elapsed_ms,
       sum(valid_cpu) / 1000 AS cpu_ms, max(duration_microsec) / 1000 AS max_ms,
       count(*) FILTER (error_code <> 0) AS failures, max(collected_at) AS last_collected
FROM ($execution_rows)
GROUP BY ALL
