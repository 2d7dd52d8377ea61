SELECT * EXCLUDE (sql_len, whole_text, location_statistics) FROM ($statement_groups)
