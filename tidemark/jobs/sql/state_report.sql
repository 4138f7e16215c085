-- The saved progress of every table.
SELECT source_alias, source_schema, source_table, target_table, mode, last_value, last_run_at,
       last_status, rows_loaded_last, rows_loaded_total
FROM sync_state
ORDER BY 1, 2, 3
