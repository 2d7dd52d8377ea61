WITH checks AS (
    SELECT *, sum(is_up::INT) OVER by_time AS good_checks, lead(checked_at) OVER by_time AS next_check
    FROM ($system_states)
    WINDOW by_time AS (PARTITION BY system_id ORDER BY checked_at)
),
outages AS (
    SELECT system_id, min(checked_at) AS down_from, last(next_check ORDER BY checked_at) AS up_at, count(*) AS down_checks
    FROM checks
    WHERE NOT is_up
    GROUP BY system_id, good_checks
),
ran AS (SELECT system_id, start_time, error_code FROM ($execution_rows) JOIN system_hosts USING (host))
SELECT o.*, count(r.start_time) AS executions_before, count(*) FILTER (r.error_code <> 0) AS failures_before
FROM outages o
LEFT JOIN ran r ON r.system_id = o.system_id AND r.start_time >= down_from - INTERVAL 1 HOUR AND r.start_time < down_from
GROUP BY ALL
