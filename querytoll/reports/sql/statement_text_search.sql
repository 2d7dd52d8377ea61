WITH groups AS (
    SELECT statement_hash, $group_figures
    FROM ($counted_rows)
    WHERE is_total AND upper(compared_text) LIKE '%FROM%LEDGER_%'
    GROUP BY 1
)
SELECT statement_hash, executions, elapsed_ms, sql_len FROM groups
