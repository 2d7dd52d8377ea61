SELECT statement_hash, sql_len, left(whole_text, 40) AS sql_text FROM ($statement_groups)
