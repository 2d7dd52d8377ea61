WITH counters AS (
    SELECT host, 'cpu_time' AS counter_name, cpu_time AS reading, cpu_time > 1073741824000000 AS too_large
    FROM statement_log
    UNION ALL SELECT host, 'records', records, records > 100000000000 FROM statement_log
    UNION ALL SELECT host, 'memory_size', memory_size, memory_size >= 1073741824000000 FROM statement_log
)
SELECT host, counter_name,
       count(*) FILTER (reading IS NULL) AS null_rows,
       count(*) FILTER (reading < 0) AS negative_rows,
       count(*) FILTER (too_large) AS too_large_rows,
       count(*) FILTER (reading >= 0 AND NOT too_large) AS valid_rows,
       max(reading) FILTER (reading >= 0 AND NOT too_large) AS max_valid
FROM counters
GROUP BY ALL
