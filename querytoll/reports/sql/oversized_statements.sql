SELECT statement_hash, executions, elapsed_ms, sql_len, left(whole_text, 9999) AS sql_text,
       row_number() OVER (ORDER BY sql_len DESC, statement_hash) AS row_num
FROM ($statement_groups)
WHERE sql_len >= 5000
