WITH groups AS (
    SELECT $every_dimension, $group_figures, 40 AS text_length
    FROM ($counted_rows)
    WHERE is_total AND start_time BETWEEN TIMESTAMP '2024-04-03' AND TIMESTAMP '2024-04-05'
    GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9, 10
)
SELECT $report_columns, row_number() OVER (ORDER BY sql_len DESC, $tie_order) AS row_num
FROM groups
