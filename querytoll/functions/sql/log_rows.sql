-- The log, with each row's kind and with garbage counters counted as zero.
SELECT *,
       start_time::DATE AS log_date,
       operation IN ('AGGREGATED_EXECUTION', 'CALL', 'EXECUTE', 'EXECUTE_DDL', 'INSERT', 'UPDATE', 'DELETE') AS is_total,
       host IS NOT NULL AND statement_hash IS NOT NULL AND app_user IS NOT NULL AND db_user IS NOT NULL
           AND statement_string IS NOT NULL AS is_reportable,
       if(cpu_time BETWEEN 0 AND 1073741824000000, cpu_time, 0) AS valid_cpu,
       if(records BETWEEN 0 AND 100000000000, records, 0) AS valid_records,
       if(memory_size >= 1073741824000000, 0, memory_size) AS valid_memory
FROM statement_log
