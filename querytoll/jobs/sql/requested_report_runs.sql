WITH calls AS (
    SELECT request_id, requested_at,
           CASE WHEN arguments[1] IN ('-h', '-help', '-u', '-usage', '-v', '-version', '-i', '-info') THEN 'info'
                WHEN coalesce(len(arguments), 0) <> 2 OR arguments[1] IS NULL OR arguments[2] IS NULL THEN 'usage'
           END AS refusal,
           if(refusal IS NULL, translate(arguments[1], 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
              NULL) AS system_id
    FROM run_requests
),
outcomes AS (
    SELECT c.*, coalesce(refusal, if(s.is_up, 'success', 'error')) AS outcome
    FROM calls c ASOF LEFT JOIN ($system_states) s ON c.system_id = s.system_id AND c.requested_at >= s.checked_at
),
groups AS (
    SELECT request_id, $every_dimension, $group_figures
    FROM outcomes JOIN system_hosts USING (system_id) JOIN ($counted_rows) USING (host)
    WHERE is_total AND start_time BETWEEN requested_at::DATE - 2 AND requested_at::DATE
    GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11
)
SELECT request_id, system_id, outcome,
       (outcome = 'error')::INT AS exit_code,
       if(outcome = 'success', count(executions), NULL) AS report_rows,
       if(outcome = 'success', coalesce(sum(executions), 0), NULL)::BIGINT AS executions,
       if(outcome = 'success', coalesce(sum(elapsed_ms), 0), NULL) AS elapsed_ms
FROM outcomes LEFT JOIN groups USING (request_id)
GROUP BY 1, 2, 3
