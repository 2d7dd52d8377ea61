-- Each distinct text with each table that it names.
WITH texts AS (SELECT DISTINCT statement_string FROM statement_log),
code AS (SELECT statement_string, $bare_code AS bare FROM texts)
SELECT DISTINCT statement_string,
       unnest(regexp_extract_all(bare, '\b(?:FROM|JOIN|INTO|UPDATE)[[:space:]]+([A-Z0-9_.]+)', 1)) AS table_name
FROM code
