WITH fields AS (
    SELECT line_id, raw_line,
           [CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') WHEN f <> '?' THEN f END
            FOR f IN regexp_extract_all(raw_line, '"(?:[^"]|"")*"|[^,"]+')] AS v,
           '"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{6}"' AS time_shape,
           ',(\?|"([^"]|"")*")' AS text_shape,
           ',(\?|-?\d+)' AS number_shape,
           time_shape || text_shape || repeat(number_shape, 4) || repeat(text_shape, 5) || number_shape
               || repeat(text_shape, 2) || repeat(number_shape, 5) || text_shape AS line_shape,
           regexp_full_match(raw_line, line_shape) AS well_formed
    FROM statement_export
),
typed AS (
    SELECT line_id,
           try_strptime(v[1], '%Y-%m-%d %H:%M:%S.%f') AS start_time, v[2] AS host, try_cast(v[3] AS INT) AS port,
           try_cast(v[4] AS BIGINT) AS connection_id, try_cast(v[5] AS BIGINT) AS network_message_id,
           try_cast(v[6] AS BIGINT) AS statement_execution_id, v[7] AS statement_hash, v[8] AS operation,
           v[9] AS app_user, v[10] AS db_user, v[11] AS application_source, try_cast(v[12] AS INT) AS error_code,
           v[13] AS error_text, v[14] AS parameters, try_cast(v[15] AS BIGINT) AS duration_microsec,
           try_cast(v[16] AS BIGINT) AS cpu_time, try_cast(v[17] AS BIGINT) AS lock_wait_duration,
           try_cast(v[18] AS BIGINT) AS records, try_cast(v[19] AS BIGINT) AS memory_size, v[20] AS statement_string
    FROM fields
    WHERE well_formed AND list_count(v[16:19]) = list_count([try_cast(n AS BIGINT) FOR n IN v[16:19]])
),
sound AS (
    SELECT * FROM typed
    WHERE year(start_time) > 0 AND operation IS NOT NULL
      AND list_count([port, connection_id, network_message_id, statement_execution_id, error_code, duration_microsec]) = 6
)
SELECT line_id, start_time IS NOT NULL AS accepted, sound.* EXCLUDE (line_id)
FROM statement_export LEFT JOIN sound USING (line_id)
