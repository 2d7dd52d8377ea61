-- All figures of every statement over the whole log.
SELECT statement_hash, $group_figures FROM ($counted_rows) WHERE is_total GROUP BY 1
