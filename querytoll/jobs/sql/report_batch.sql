WITH groups AS (
    SELECT g.*, d.result_rows,
           if(d.sql_text_output_length = -1, 9999, greatest(d.sql_text_output_length, 0)) AS text_length,
           if(d.order_by = 'TIME', g.start_time, NULL) AS order_text,
           CASE d.order_by
               WHEN 'DURATION' THEN elapsed_ms
               WHEN 'MEMORY' THEN mem_used_gb
               WHEN 'CPU' THEN cpu_ms
               WHEN 'EXECUTIONS' THEN executions
               WHEN 'LENGTH' THEN sql_len
           END AS order_figure
    FROM ($saved_report_groups) g JOIN report_definitions d USING (report_id)
    WHERE sql_len >= d.min_sql_text_length
)
SELECT report_id, $report_columns,
       row_number() OVER (PARTITION BY report_id ORDER BY order_text DESC, order_figure DESC, $tie_order) AS row_num
FROM groups
QUALIFY result_rows = -1 OR row_num <= result_rows
