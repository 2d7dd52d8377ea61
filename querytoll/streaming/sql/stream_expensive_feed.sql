SELECT start_time, host, connection_id, statement_hash, operation, app_user, db_user, error_code,
       duration_microsec / 1000 AS elapsed_ms, length(statement_string) AS sql_len
FROM ($execution_rows)
WHERE is_reportable AND duration_microsec >= 10000000
