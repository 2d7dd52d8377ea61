WITH statement_log AS (
    SELECT * FROM statement_log WHERE start_time BETWEEN TIMESTAMP '2024-04-03' AND TIMESTAMP '2024-04-05'
)
SELECT * FROM ($printed_log)
