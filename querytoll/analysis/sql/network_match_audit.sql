WITH logged AS (
    SELECT host, port, duration_microsec,
           (SELECT count(*) FROM network_io n
            WHERE n.host = l.host AND n.port = l.port
              AND n.connection_id = l.connection_id AND n.message_id = l.network_message_id) AS timings
    FROM statement_log l
),
timed AS (
    SELECT host, port,
           NOT EXISTS (SELECT 1 FROM statement_log l
                       WHERE n.host = l.host AND n.port = l.port
                         AND n.connection_id = l.connection_id AND n.message_id = l.network_message_id) AS is_orphan
    FROM network_io n
)
SELECT host, port,
       count(timings) AS log_rows,
       count(*) FILTER (timings = 0) AS unmatched_log_rows,
       count(*) FILTER (timings > 1) AS fanned_log_rows,
       sum(if(timings > 1, timings - 1, 0))::BIGINT AS extra_executions,
       sum(if(timings > 1, (timings - 1) * duration_microsec::HUGEINT, 0)) / 1000 AS extra_elapsed_ms,
       count(is_orphan) AS network_rows,
       count(*) FILTER (is_orphan) AS orphan_network_rows
FROM (FROM logged UNION ALL BY NAME FROM timed)
GROUP BY ALL
