-- The printed default report on the whole log.
WITH groups AS (
    SELECT $every_dimension, $group_figures,
           -- The nine measures in whole hundredths; integer division cuts toward zero.
           [sum(duration_microsec) // 10,
            sum(valid_cpu) // 10,
            sum(duration_microsec) // (10 * executions),
            sum(server_duration) // (10 * executions),
            sum(valid_records) * 100 // executions,
            sum(lock_wait_duration) // (10 * executions),
            sum(valid_cpu) // (10 * executions),
            sum(valid_memory) * 100 // 1073741824,
            sum(valid_memory) * 100 // (1073741824 * executions)] AS hundredths
    FROM ($counted_rows)
    WHERE is_total
    GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9, 10
),
numbered AS (
    SELECT *,
           [if(h < 0, '-', '') || abs(h) // 100 || '.' || lpad((abs(h) % 100)::VARCHAR, 2, '0') FOR h IN hundredths] AS shown,
           row_number() OVER (ORDER BY sql_len DESC, $tie_order) AS row_num
    FROM groups
)
SELECT start_time, host, lpad(conn_id, 10, ' ') AS conn_id, statement_hash,
       lpad(executions::VARCHAR, 10, ' ') AS executions,
       lpad(shown[1], 14, ' ') AS elapsed_ms,
       lpad(shown[2], 10, ' ') AS cpu_ms,
       lpad(shown[3], 15, ' ') AS ela_per_exec_ms,
       coalesce(lpad(shown[4], 15, ' '), 'n/a') AS srv_per_exec_ms,
       lpad(shown[5], 13, ' ') AS rec_per_exec,
       coalesce(lpad(shown[6], 16, ' '), '') AS lock_per_exec_ms,
       lpad(shown[7], 15, ' ') AS cpu_per_exec_ms,
       coalesce(lpad(shown[8], 11, ' '), '') AS mem_used_gb,
       coalesce(lpad(shown[9], 15, ' '), '') AS mem_per_exec_gb,
       operation, coalesce(app_source, '') AS app_source, app_user, db_user, coalesce(error, '') AS error,
       lpad(trunc(sql_len)::BIGINT::VARCHAR, 7, ' ') AS sql_len,
       left(whole_text, 40) AS sql_text, coalesce(bind_values, '') AS bind_values, location_statistics, row_num
FROM numbered
