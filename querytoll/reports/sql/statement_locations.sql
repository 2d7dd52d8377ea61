SELECT statement_hash, location_statistics FROM ($statement_groups)
