SELECT report_id, start_time, host, conn_id, statement_hash, operation, app_source, app_user, db_user, error,
       bind_values, executions
FROM ($saved_report_groups)
