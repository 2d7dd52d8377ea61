WITH reduced AS (
    SELECT statement_hash, duration_microsec,
           regexp_replace(statement_string, '(''[^'']*'')+', '?', 'g') AS without_texts,
           regexp_replace(without_texts, '\b[0-9]+(\.[0-9]+)?', '?', 'g') AS without_numbers,
           trim(regexp_replace(without_numbers, '[[:space:]]+', ' ', 'g'), ' ') AS on_one_line,
           regexp_replace(on_one_line, '\?( *, *\?)+', '?', 'g') AS without_lists
    FROM ($execution_rows)
    WHERE statement_string IS NOT NULL
)
SELECT translate(without_lists, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS family_text,
       count(DISTINCT statement_hash) AS hashes, count(*) AS executions, sum(duration_microsec) / 1000 AS elapsed_ms
FROM reduced
GROUP BY ALL
