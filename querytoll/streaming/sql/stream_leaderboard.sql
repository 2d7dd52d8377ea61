WITH entries AS (SELECT DISTINCT * EXCLUDE (collected_at) FROM ($execution_rows) WHERE statement_hash IS NOT NULL)
SELECT row_number() OVER (ORDER BY sum(valid_cpu) DESC, statement_hash) AS row_num,
       statement_hash, count(*) AS executions, sum(valid_cpu) / 1000 AS cpu_ms, max(start_time) AS last_start
FROM entries
GROUP BY statement_hash
QUALIFY row_num <= 20
