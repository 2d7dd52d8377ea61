-- The order of report rows that are equally expensive.
start_time, host, conn_id, statement_hash, operation, app_source, app_user, db_user, error, bind_values
