WITH dated AS (
    SELECT *, date_trunc('hour', start_time) AS hour_start, hour_start + INTERVAL 2 HOURS AS deadline
    FROM ($execution_rows)
)
SELECT hour_start, statement_hash, count(*) AS executions, sum(duration_microsec) / 1000 AS elapsed_ms
FROM dated
WHERE collected_at <= deadline AND deadline < (SELECT max(collected_at) FROM statement_log)
GROUP BY ALL
