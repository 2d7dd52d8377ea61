SELECT statement_hash, parameters AS bind_values, count(*) AS estimated_executions,
       (sum(count(*)) OVER ())::BIGINT AS total_executions
FROM ($execution_rows)
WHERE statement_hash IS NOT NULL AND parameters <> ''
GROUP BY 1, 2
QUALIFY estimated_executions * 1000 >= total_executions
