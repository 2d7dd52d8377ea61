WITH weeks AS (
    SELECT date_trunc('week', start_time)::DATE AS week_start, statement_hash, count(*) AS n, sum(duration_microsec) AS us
    FROM ($timed_statement_rows)
    GROUP BY ALL
),
weeks_before AS (SELECT * REPLACE (week_start + 7 AS week_start) FROM weeks)
SELECT week_start, statement_hash, coalesce(w.n, 0) AS executions, coalesce(b.n, 0) AS previous_executions,
       w.us / w.n / 1000 AS mean_ms, b.us / b.n / 1000 AS previous_mean_ms,
       CASE WHEN b.n IS NULL THEN 'new'
            WHEN w.n IS NULL THEN 'gone'
            WHEN w.us * b.n >= 2 * b.us * w.n THEN 'slower'
            WHEN 2 * w.us * b.n <= b.us * w.n THEN 'faster'
            ELSE 'steady'
       END AS verdict
FROM weeks w FULL JOIN weeks_before b USING (week_start, statement_hash)
WHERE week_start > (SELECT min(week_start) FROM weeks) AND week_start <= (SELECT max(week_start) FROM weeks)
