-- The 23 columns of a report, as a select list over groups that have a text_length to show.
start_time, host, conn_id, statement_hash, executions, elapsed_ms, cpu_ms, ela_per_exec_ms, srv_per_exec_ms,
rec_per_exec, lock_per_exec_ms, cpu_per_exec_ms, mem_used_gb, mem_per_exec_gb, operation, app_source, app_user,
db_user, error, sql_len, left(whole_text, text_length) AS sql_text, bind_values, location_statistics
