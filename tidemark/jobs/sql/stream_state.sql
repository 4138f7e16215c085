-- Each table's state after all of its attempts, in the order in which they started.
SELECT source_alias, source_schema, source_table, mode, incremental_column,
       last_value(new_last_value IGNORE NULLS) OVER history AS last_value,
       coalesce(finished_at, started_at) AS last_run_at, status AS last_status,
       rows_loaded AS rows_loaded_last,
       (sum(coalesce(rows_loaded, 0)) OVER history)::BIGINT AS rows_loaded_total
FROM sync_runs
WINDOW history AS (PARTITION BY source_alias, source_schema, source_table
                   ORDER BY started_at, id)
QUALIFY lead(id) OVER history IS NULL
