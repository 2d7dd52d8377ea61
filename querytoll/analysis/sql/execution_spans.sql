-- Each execution once, with the time at which it ended.
SELECT host, connection_id, start_time,
       start_time + to_microseconds(max(duration_microsec)) AS end_time,
       max(lock_wait_duration) AS lock_wait_us,
       max(if(valid_memory > 0, valid_memory, 0)) AS memory_bytes,
       bool_or(operation IN ('INSERT', 'UPDATE', 'DELETE')) AS is_writer
FROM ($execution_rows)
WHERE host IS NOT NULL AND duration_microsec > 0
GROUP BY 1, 2, 3
