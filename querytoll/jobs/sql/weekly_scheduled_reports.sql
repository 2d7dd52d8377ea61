WITH mondays AS (
    SELECT DISTINCT date_trunc('week', start_time)::DATE + unnest([0, 7]) AS run_date FROM statement_log
),
groups AS (
    SELECT run_date, $every_dimension, $group_figures, 40 AS text_length
    FROM ($counted_rows) JOIN mondays ON start_time BETWEEN run_date - 2 AND run_date
    WHERE is_total
    GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11
)
SELECT run_date, $report_columns, row_number() OVER (PARTITION BY run_date ORDER BY sql_len DESC, $tie_order) AS row_num
FROM groups
