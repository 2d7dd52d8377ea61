WITH groups AS (
    SELECT system_id, statement_hash, count(*) AS executions, sum(duration_microsec) AS elapsed_us
    FROM ($execution_rows) LEFT JOIN system_hosts USING (host)
    WHERE statement_hash IS NOT NULL
    GROUP BY ALL
)
SELECT system_id, statement_hash, executions, elapsed_us / 1000 AS elapsed_ms,
       elapsed_us / nullif(sum(elapsed_us) OVER (PARTITION BY system_id), 0) AS system_share,
       row_number() OVER (PARTITION BY system_id ORDER BY elapsed_us DESC, statement_hash) AS row_num
FROM groups
QUALIFY row_num <= 10
