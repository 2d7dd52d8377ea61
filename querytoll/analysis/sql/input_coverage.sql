WITH feeds AS (
    SELECT 'statement_log' AS source, start_time AS dated_at FROM statement_log
    UNION ALL SELECT 'network_io', collected_at FROM network_io
    UNION ALL SELECT 'location_stats', collected_at FROM location_stats
),
marked AS (
    SELECT *, if(dated_at BETWEEN TIMESTAMP '2024-04-03' AND TIMESTAMP '2024-04-05', dated_at, NULL) AS inside FROM feeds
)
SELECT source, count(dated_at) AS total_rows, count(inside) AS window_rows, min(inside) AS first_time,
       max(inside) AS last_time, count(DISTINCT date_trunc('hour', inside)) AS hours_covered, count(inside) > 0 AS ready
FROM (SELECT unnest(['statement_log', 'network_io', 'location_stats']) AS source) LEFT JOIN marked USING (source)
GROUP BY ALL
