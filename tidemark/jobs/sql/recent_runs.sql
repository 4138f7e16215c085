-- The 50 newest attempts.
SELECT id, run_id, source_alias, source_schema, source_table, target_table, mode, status,
       rows_loaded, started_at, finished_at
FROM sync_runs
ORDER BY started_at DESC, id DESC
LIMIT 50
