WITH zoned AS MATERIALIZED (FROM system_hosts WHERE zone_name IN (SELECT name FROM pg_timezone_names())),
converted AS (
    -- The offset of the day before is preferred wherever it still explains the local time.
    SELECT system_id, duration_microsec,
           timezone('UTC', timezone(zone_name, start_time - INTERVAL 1 DAY)) + INTERVAL 1 DAY AS by_old_offset,
           if(timezone(zone_name, timezone('UTC', by_old_offset)) = start_time, by_old_offset,
              timezone('UTC', timezone(zone_name, start_time))) AS utc_time
    FROM ($execution_rows) JOIN zoned USING (host)
)
SELECT system_id, date_trunc('hour', utc_time) AS utc_hour, count(*) AS executions,
       sum(duration_microsec) / 1000 AS elapsed_ms
FROM converted
GROUP BY ALL
