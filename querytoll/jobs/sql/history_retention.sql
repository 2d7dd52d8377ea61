WITH verdicts AS (
    SELECT 'statement_log' AS source, start_time::DATE AS log_date, start_time AS needed_until FROM statement_log
    UNION ALL
    SELECT 'network_io', collected_at::DATE,
           coalesce((SELECT max(start_time) FROM statement_log l
                     WHERE l.host = n.host AND l.port = n.port AND l.connection_id = n.connection_id
                       AND l.network_message_id = n.message_id), collected_at)
    FROM network_io n
    UNION ALL
    SELECT 'location_stats', collected_at::DATE,
           coalesce((SELECT max(start_time) FROM statement_log l
                     WHERE l.statement_execution_id = nullif(s.statement_execution_id, 0)), collected_at)
    FROM location_stats s
)
SELECT source, log_date, count(*) AS rows_before,
       count(*) FILTER (needed_until >= TIMESTAMP '2024-03-22') AS kept_rows, rows_before - kept_rows AS expired_rows
FROM verdicts
GROUP BY source, log_date
