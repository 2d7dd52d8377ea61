-- The ten dimensions of a counted row, as a select list.
start_second AS start_time, host, conn_id, statement_hash, operation, application_source AS app_source,
app_user, db_user, error, parameters AS bind_values
