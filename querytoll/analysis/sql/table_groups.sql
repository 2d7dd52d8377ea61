WITH RECURSIVE named AS MATERIALIZED ($named_tables),
links AS MATERIALIZED (
    SELECT DISTINCT a.table_name, b.table_name AS neighbour FROM named a JOIN named b USING (statement_string)
),
-- Only a table without a smaller neighbour can be the smallest of its group.
reached AS (
    SELECT table_name, table_name AS origin FROM links GROUP BY table_name HAVING min(neighbour) = table_name
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (table_name)
),
grouped AS (SELECT table_name, min(origin) AS group_name FROM reached GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY group_name) AS group_size FROM grouped
