-- Whether each system was up at each of its check times.
SELECT system_id, checked_at, bool_and(active_status IS NOT DISTINCT FROM 'YES') AS is_up
FROM database_status
GROUP BY ALL
