WITH bind_sets AS (
    SELECT statement_hash, parameters, sum(duration_microsec) / count(*) / 1000 AS mean_ms
    FROM ($timed_statement_rows)
    WHERE parameters <> ''
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT statement_hash, count(*) AS bind_sets, first(parameters ORDER BY mean_ms DESC, parameters) AS slowest_binds,
       max(mean_ms) AS slowest_ms, min(mean_ms) AS fastest_ms, max(mean_ms) / min(mean_ms) AS spread
FROM bind_sets
GROUP BY ALL
HAVING count(*) >= 2
