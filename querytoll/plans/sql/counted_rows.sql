-- The rows that a report can count: each once per network timing, with everything that is shown of it.
SELECT l.*,
       n.server_duration,
       e.location_statistics AS location_list,
       strftime(l.start_time, '%Y/%m/%d %H:%M:%S') AS start_second,
       l.connection_id::VARCHAR AS conn_id,
       if(l.error_text = '', l.error_code::VARCHAR, format('{} ({})', l.error_code, l.error_text)) AS error,
       left(l.statement_string, 5000) AS compared_text,
       ltrim(compared_text, ' ') AS trimmed_text,
       strpos(upper(trimmed_text), 'FROM') AS from_at,
       if(from_at > 15, concat(left(trimmed_text, strpos(trimmed_text, ' ')), '...', trimmed_text[from_at - 1:]),
          trimmed_text) AS short_text
FROM ($log_rows) l
LEFT JOIN network_io n
       ON (n.host, n.port, n.connection_id, n.message_id) = (l.host, l.port, l.connection_id, l.network_message_id)
LEFT JOIN ($location_lists) e USING (statement_execution_id)
WHERE l.is_reportable
