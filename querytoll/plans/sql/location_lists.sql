-- Each execution's locations and their peaks as text.
WITH peaks AS (
    SELECT statement_execution_id, execution_host, execution_port, max(memory_size) AS peak
    FROM location_stats
    WHERE statement_execution_id <> 0
    GROUP BY ALL
),
labelled AS (SELECT *, sign(peak) * ((abs(peak::HUGEINT) + 524288) // 1048576) AS megabytes FROM peaks)
SELECT statement_execution_id,
       count(*) AS locations,
       max(peak) AS peak_bytes,
       string_agg(format('{} MB ({}:{})', megabytes, execution_host, execution_port), ';'
                  ORDER BY peak DESC, execution_host, execution_port) AS location_statistics
FROM labelled
GROUP BY ALL
