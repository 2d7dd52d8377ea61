WITH medians AS (
    SELECT statement_hash, list(duration_microsec ORDER BY duration_microsec)[(count(*) + 1) // 2] AS median_us
    FROM ($timed_statement_rows)
    GROUP BY ALL
    HAVING count(*) >= 20
)
SELECT start_time, host, connection_id, statement_hash, parameters, duration_microsec, median_us,
       duration_microsec / median_us AS slowdown
FROM ($timed_statement_rows) JOIN medians USING (statement_hash)
WHERE duration_microsec > 10 * median_us::HUGEINT
