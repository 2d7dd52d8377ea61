WITH entries AS (
    SELECT start_time, host, port, connection_id, network_message_id, statement_execution_id, operation,
           count(collected_at) > 0 AS logged, count(line_id) > 0 AS dumped
    FROM (SELECT * FROM statement_log UNION ALL BY NAME SELECT * FROM ($export_ingest) WHERE accepted)
    GROUP BY ALL
)
SELECT start_time::DATE AS log_date,
       count(*) FILTER (logged) AS entries_before,
       count(*) FILTER (NOT logged) AS inserted,
       count(*) FILTER (logged AND dumped) AS already_known,
       count(*) AS entries_after
FROM entries
GROUP BY ALL
