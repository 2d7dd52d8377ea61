WITH spans AS MATERIALIZED ($execution_spans),
starts AS (
    SELECT s.host, s.connection_id, s.start_time, count(*) AS running
    FROM spans s JOIN spans o ON o.host = s.host AND o.start_time <= s.start_time AND s.start_time < o.end_time
    GROUP BY ALL
)
SELECT host, start_time::DATE AS log_date, count(*) AS executions, max(running) AS peak_running,
       first(start_time ORDER BY running DESC, start_time) AS peak_at
FROM starts
GROUP BY ALL
