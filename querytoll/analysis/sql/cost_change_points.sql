WITH logs AS MATERIALIZED (SELECT statement_hash, log_date, ln(duration_microsec) AS x FROM ($timed_statement_rows)),
splits AS (
    SELECT statement_hash, change_date,
           count(*) FILTER (log_date < change_date) AS rows_before,
           count(*) FILTER (log_date >= change_date) AS rows_after,
           avg(x) FILTER (log_date < change_date) AS mean_before,
           avg(x) FILTER (log_date >= change_date) AS mean_after,
           rows_before * rows_after / count(*) * (mean_before - mean_after) ** 2 AS score
    FROM logs JOIN (SELECT DISTINCT statement_hash, log_date AS change_date FROM logs) USING (statement_hash)
    GROUP BY 1, 2
    HAVING rows_before > 0
),
best AS (FROM splits QUALIFY score >= max(score) OVER (PARTITION BY statement_hash) - 0.000001)
SELECT statement_hash, change_date, rows_before, rows_after,
       exp(mean_before) / 1000 AS before_ms, exp(mean_after) / 1000 AS after_ms
FROM best
QUALIFY change_date = min(change_date) OVER (PARTITION BY statement_hash)
