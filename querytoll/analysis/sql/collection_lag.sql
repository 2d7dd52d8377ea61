WITH entries AS (
    SELECT * EXCLUDE (collected_at), count(*) AS copies, min(collected_at) AS first_collected
    FROM statement_log
    GROUP BY ALL
),
lags AS (SELECT *, start_time::DATE AS log_date, epoch_us(first_collected) - epoch_us(start_time) AS lag_us FROM entries)
SELECT log_date, host, count(*) AS entries, sum(copies - 1)::BIGINT AS extra_copies,
       count(*) FILTER (first_collected > log_date + INTERVAL 26 HOURS) AS late_entries,
       list(lag_us ORDER BY lag_us)[(count(*) + 1) // 2] / 1e6 AS median_lag_s, max(lag_us) / 1e6 AS max_lag_s
FROM lags
GROUP BY ALL
