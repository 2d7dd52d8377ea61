WITH groups AS (
    SELECT log_date,
           concat_ws(',', if(host IS NULL, 'host', NULL), if(statement_hash IS NULL, 'statement_hash', NULL),
                     if(app_user IS NULL, 'app_user', NULL), if(db_user IS NULL, 'db_user', NULL),
                     if(statement_string IS NULL, 'statement_string', NULL)) AS missing_fields,
           count(*) AS executions, sum(duration_microsec) AS elapsed_us
    FROM ($execution_rows)
    GROUP BY ALL
)
SELECT log_date, missing_fields, executions, elapsed_us / 1000 AS elapsed_ms,
       elapsed_us / nullif(sum(elapsed_us) OVER (PARTITION BY log_date), 0) AS elapsed_share
FROM groups
