SELECT start_time, host, port, connection_id, network_message_id, statement_execution_id, operation,
       first(duration_microsec ORDER BY collected_at DESC, duration_microsec DESC) AS duration_microsec,
       count(*) AS copies, min(collected_at) AS first_collected, max(collected_at) AS last_collected
FROM statement_log
GROUP BY ALL
