-- The executions of known statements with a believable duration.
SELECT * FROM ($execution_rows) WHERE statement_hash IS NOT NULL AND duration_microsec > 0
