WITH groups AS (
    SELECT statement_hash, count(*) AS executions, sum(duration_microsec) AS elapsed_us
    FROM ($timed_statement_rows)
    GROUP BY ALL
)
SELECT statement_hash, executions, elapsed_us / 1000 AS elapsed_ms, row_number() OVER by_cost AS row_num,
       elapsed_us / sum(elapsed_us) OVER () AS elapsed_share,
       sum(elapsed_us) OVER by_cost / sum(elapsed_us) OVER () AS cumulative_share
FROM groups
WINDOW by_cost AS (ORDER BY elapsed_us DESC, statement_hash)
