-- Whether the resolved definition d selects the log row r, as a condition.
r.start_time BETWEEN d.window_begin + d.shift AND d.window_end + d.shift
AND d.conn_id IN (-1, r.connection_id)
AND d.error_code IN (-1, r.error_code)
AND if(d.only_errors = ' ', true, r.error_code <> 0)
AND if(d.min_duration_s = -1, true, r.duration_microsec / 1e6 >= d.min_duration_s)
AND if(d.min_mem_gb = -1, true, r.memory_size / 1073741824 >= d.min_mem_gb)
AND if(d.max_mem_gb = -1, true, r.memory_size / 1073741824 <= d.max_mem_gb)
AND (d.operations = '%' OR contains(d.operations, r.operation) OR (d.operations = 'TOTAL' AND r.is_total))
AND r.host LIKE d.host AND r.statement_hash LIKE d.statement_hash
AND r.app_user LIKE d.app_user AND r.db_user LIKE d.db_user
AND coalesce(r.application_source, '') LIKE d.app_source AND coalesce(r.error_text, '') LIKE d.error_text
AND if(d.sql_pattern = '%', r.is_reportable, upper(left(r.statement_string, 5000)) LIKE upper(d.sql_pattern))
