WITH sorted AS (
    SELECT statement_hash, count(*) AS executions, list(duration_microsec ORDER BY duration_microsec) AS durations
    FROM ($execution_rows)
    WHERE statement_hash IS NOT NULL
    GROUP BY ALL
)
SELECT statement_hash, executions,
       durations[ceil(50 * executions / 100)::BIGINT] AS p50_us,
       durations[ceil(95 * executions / 100)::BIGINT] AS p95_us,
       durations[ceil(99 * executions / 100)::BIGINT] AS p99_us,
       durations[executions] AS max_us
FROM sorted
