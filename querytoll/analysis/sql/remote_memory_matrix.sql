WITH peaks AS (
    SELECT statement_execution_id, execution_host, execution_port, max(memory_size) AS peak
    FROM location_stats
    WHERE statement_execution_id <> 0 AND execution_host IS NOT NULL AND memory_size >= 0
    GROUP BY ALL
),
origins AS (SELECT statement_execution_id, min(host) AS origin_host FROM statement_log GROUP BY ALL)
SELECT origin_host, execution_host, count(DISTINCT statement_execution_id) AS executions,
       sum(peak) / 1073741824 AS peak_sum_gb, max(peak) / 1073741824 AS peak_max_gb
FROM peaks LEFT JOIN origins USING (statement_execution_id)
GROUP BY ALL
