-- The groups of every saved report with all their figures.
WITH selected AS (
    SELECT r.*, d,
           r.start_time - d.shift AS shifted,
           if(d.aggregate_by = 'NONE', 'TIME HOST CONN_ID HASH OPERATION SOURCE APP_USER DB_USER ERROR BINDS',
              d.aggregate_by) AS kept,
           nullif(try_cast(regexp_extract(d.time_aggregate_by, '\ATS(\d+)\z', 1) AS BIGINT), 0) AS slice_s
    FROM ($resolved_definitions) d JOIN ($counted_rows) r ON $definition_selects_row
),
timed AS (
    SELECT *,
           if(slice_s IS NULL, shifted, time_bucket(to_seconds(slice_s), shifted, TIMESTAMP '2014-01-01')) AS t,
           CASE WHEN slice_s IS NOT NULL OR d.time_aggregate_by = 'NONE' THEN 'YYYY/MM/DD HH24:MI:SS'
                WHEN d.time_aggregate_by = 'HOUR' THEN 'YYYY/MM/DD HH24'
                WHEN d.time_aggregate_by = 'DAY' THEN 'YYYY/MM/DD (DY)'
                WHEN d.time_aggregate_by = 'HOUR_OF_DAY' THEN 'HH24'
                WHEN NOT starts_with(d.time_aggregate_by, 'TS') THEN d.time_aggregate_by
           END AS pattern,
           MAP(['YYYY', 'MM', 'DD', 'HH24', 'MI', 'SS', 'DY'],
               string_split(upper(strftime(t, '%Y %m %d %H %M %S %a')), ' ')) AS fields
    FROM selected
),
labelled AS (
    SELECT *,
           array_to_string([coalesce(fields[piece], piece)
                            FOR piece IN regexp_extract_all(pattern, '(?s)YYYY|MM|DD|HH24|MI|SS|DY|.')], '') AS time_text
    FROM timed
)
SELECT d.report_id,
       if(contains(kept, 'TIME'), time_text, 'any') AS start_time,
       if(contains(kept, 'HOST'), host, coalesce(nullif(d.host, '%'), 'any')) AS host,
       if(contains(kept, 'CONN_ID'), conn_id, coalesce(nullif(d.conn_id, -1)::VARCHAR, 'any')) AS conn_id,
       if(contains(kept, 'HASH'), statement_hash, coalesce(nullif(d.statement_hash, '%'), 'any')) AS statement_hash,
       if(contains(kept, 'OPERATION'), operation, coalesce(nullif(d.operations, '%'), 'any')) AS operation,
       if(contains(kept, 'SOURCE'), application_source, coalesce(nullif(d.app_source, '%'), 'any')) AS app_source,
       if(contains(kept, 'APP_USER'), app_user, coalesce(nullif(d.app_user, '%'), 'any')) AS app_user,
       if(contains(kept, 'DB_USER'), db_user, coalesce(nullif(d.db_user, '%'), 'any')) AS db_user,
       if(contains(kept, 'ERROR'), error, 'any') AS error,
       if(contains(kept, 'BINDS'), parameters, 'any') AS bind_values,
       $group_figures
FROM labelled
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11
