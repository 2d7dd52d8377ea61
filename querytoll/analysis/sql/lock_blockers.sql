WITH spans AS MATERIALIZED ($execution_spans)
SELECT s.host, s.connection_id, s.start_time, s.lock_wait_us, count(w.host) AS candidates,
       first(w.connection_id ORDER BY w.start_time DESC, w.connection_id) AS blocker_connection_id,
       max(w.start_time) AS blocker_start
FROM spans s
LEFT JOIN (FROM spans WHERE is_writer) w
       ON w.host = s.host AND w.connection_id <> s.connection_id
      AND w.start_time < s.start_time AND s.start_time < w.end_time
WHERE s.lock_wait_us > 0
GROUP BY ALL
