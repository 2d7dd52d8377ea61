WITH attempts AS (
    SELECT host, connection_id, statement_hash, start_time, bool_or(error_code <> 0) AS failed
    FROM ($execution_rows)
    WHERE host IS NOT NULL AND statement_hash IS NOT NULL
    GROUP BY ALL
),
followed AS (
    SELECT *, if(lead(start_time) OVER by_time <= start_time + INTERVAL 600 SECONDS, lead(failed) OVER by_time, NULL)
                  AS retry_failed
    FROM attempts
    WINDOW by_time AS (PARTITION BY host, connection_id, statement_hash ORDER BY start_time)
)
SELECT statement_hash, count(*) AS failures, count(*) FILTER (NOT retry_failed) AS recovered,
       count(*) FILTER (retry_failed) AS failed_again, count(*) FILTER (retry_failed IS NULL) AS not_retried
FROM followed
WHERE failed
GROUP BY ALL
