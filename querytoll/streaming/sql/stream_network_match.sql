SELECT l.start_time, host, port, connection_id, n.message_id, l.statement_hash, l.duration_microsec, n.server_duration
FROM ($execution_rows) l JOIN network_io n USING (host, port, connection_id)
WHERE n.message_id = l.network_message_id AND abs(epoch_us(n.collected_at) - epoch_us(l.collected_at)) <= 3600000000
