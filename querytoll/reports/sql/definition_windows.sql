SELECT report_id, window_begin, window_end,
       CASE WHEN window_begin IS NULL OR window_end IS NULL THEN 'invalid'
            WHEN window_begin > window_end THEN 'reversed'
            ELSE 'ok'
       END AS status,
       (SELECT count(*) FROM statement_log WHERE start_time - shift BETWEEN window_begin AND window_end) AS log_rows
FROM ($resolved_definitions)
