SELECT CASE grouping(system_id, host, port) WHEN 0 THEN 'service' WHEN 1 THEN 'host' WHEN 3 THEN 'system' ELSE 'all' END
           AS scope,
       system_id, host, port, count(*) AS executions, sum(duration_microsec) / 1000 AS elapsed_ms,
       sum(valid_cpu) / 1000 AS cpu_ms, count(DISTINCT statement_hash) AS statements
FROM ($execution_rows) LEFT JOIN system_hosts USING (host)
GROUP BY ROLLUP (system_id, host, port)
