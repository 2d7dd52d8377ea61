-- The log rows that hold the totals of an execution.
SELECT * FROM ($log_rows) WHERE is_total
