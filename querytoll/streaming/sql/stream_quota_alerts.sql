WITH running AS (
    SELECT app_user, log_date, collected_at AS alert_at, count(*) OVER so_far AS executions,
           sum(duration_microsec) OVER so_far / 1000 AS elapsed_ms
    FROM ($execution_rows)
    WHERE app_user IS NOT NULL AND duration_microsec > 0
    WINDOW so_far AS (PARTITION BY app_user, log_date ORDER BY collected_at)
)
SELECT * FROM running
WHERE elapsed_ms >= 300000
QUALIFY row_number() OVER (PARTITION BY app_user, log_date ORDER BY alert_at) = 1
