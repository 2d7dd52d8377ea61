WITH marked AS (
    SELECT *, isodow(start_time) >= 6 OR start_time = date_trunc('week', start_time) AS covered
    FROM ($execution_rows)
    WHERE is_reportable
)
SELECT statement_hash, count(*) FILTER (covered) AS covered_rows, count(*) FILTER (NOT covered) AS missed_rows,
       sum(if(covered, duration_microsec, 0)) / 1000 AS covered_ms,
       sum(if(covered, 0, duration_microsec)) / 1000 AS missed_ms, NOT bool_or(covered) AS never_reported
FROM marked
GROUP BY ALL
