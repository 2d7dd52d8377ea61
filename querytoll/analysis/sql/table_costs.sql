SELECT table_name, count(*) AS executions, sum(duration_microsec) / 1000 AS elapsed_ms,
       count(DISTINCT statement_hash) AS statements
FROM ($execution_rows) JOIN ($named_tables) USING (statement_string)
GROUP BY ALL
