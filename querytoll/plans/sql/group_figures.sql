-- The figures of a group of counted rows, as a select list.
count(*) AS executions,
sum(duration_microsec) / 1000 AS elapsed_ms,
sum(valid_cpu) / 1000 AS cpu_ms,
elapsed_ms / executions AS ela_per_exec_ms,
sum(server_duration) / 1000 / executions AS srv_per_exec_ms,
sum(valid_records) / executions AS rec_per_exec,
sum(lock_wait_duration) / 1000 / executions AS lock_per_exec_ms,
cpu_ms / executions AS cpu_per_exec_ms,
sum(valid_memory) / 1073741824 AS mem_used_gb,
mem_used_gb / executions AS mem_per_exec_gb,
sum(length(statement_string)) / executions AS sql_len,
if(count(DISTINCT compared_text) > 1, 'various', any_value(short_text)) AS whole_text,
if(count(DISTINCT location_list) > 1, 'various', coalesce(any_value(location_list), '')) AS location_statistics
