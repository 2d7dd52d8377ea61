WITH judged AS (
    SELECT 'statement_log' AS source, start_time AS dated_at, duration_microsec < 0 OR collected_at < start_time AS rejected
    FROM statement_log
    UNION ALL SELECT 'network_io', collected_at, host IS NULL FROM network_io
    UNION ALL SELECT 'location_stats', collected_at, execution_host IS NULL FROM location_stats
)
SELECT source, dated_at::DATE AS log_date,
       count(*) FILTER (NOT rejected) AS stored_rows, count(*) FILTER (rejected) AS rejected_rows
FROM judged
GROUP BY ALL
