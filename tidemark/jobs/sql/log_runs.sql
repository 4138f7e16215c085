-- The log after the last day's attempts have been appended in their stored form.
SELECT id, run_id, source_alias, source_schema, source_table, target_table, mode,
       started_at, finished_at, status,
       CASE WHEN stored THEN rows_loaded
            WHEN status = 'error' THEN 0
            ELSE coalesce(rows_loaded, 0) END AS rows_loaded,
       if(stored, error_message, left(error_message, 2000)) AS error_message
FROM (SELECT *, started_at < TIMESTAMP '2025-03-01 00:00:00' AS stored FROM sync_runs)
