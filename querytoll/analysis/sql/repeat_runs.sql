WITH attempts AS (
    SELECT host, connection_id, statement_hash, start_time, max(duration_microsec) AS duration_us
    FROM ($execution_rows)
    WHERE host IS NOT NULL AND statement_hash IS NOT NULL
    GROUP BY ALL
),
placed AS (
    SELECT *,
           row_number() OVER (PARTITION BY host, connection_id ORDER BY start_time, statement_hash)
               - row_number() OVER (PARTITION BY host, connection_id, statement_hash ORDER BY start_time) AS others_before
    FROM attempts
)
SELECT host, connection_id, statement_hash, min(start_time) AS first_start, max(start_time) AS last_start,
       count(*) AS executions, sum(duration_us) / 1000 AS elapsed_ms
FROM placed
GROUP BY host, connection_id, statement_hash, others_before
HAVING count(*) >= 5
