WITH selected AS (
    SELECT d.report_id, r.statement_hash, r.duration_microsec
    FROM ($resolved_definitions) d JOIN ($log_rows) r ON $definition_selects_row
)
SELECT report_id,
       count(s.duration_microsec) AS selected_rows,
       count(DISTINCT s.statement_hash) AS statements,
       coalesce(sum(s.duration_microsec), 0) / 1000 AS elapsed_ms
FROM report_definitions LEFT JOIN selected s USING (report_id)
GROUP BY ALL
