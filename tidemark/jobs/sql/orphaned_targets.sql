-- The state rows whose source, schema or table is gone.
SELECT source_alias, source_schema, source_table, target_table, last_run_at, CASE
    WHEN schema_names IS NULL THEN 'source_removed'
    WHEN NOT list_contains(schema_names, source_schema) THEN 'schema_removed'
    WHEN table_type IS DISTINCT FROM 'BASE TABLE' THEN 'table_dropped'
END AS reason
FROM sync_state
LEFT JOIN sync_sources USING (source_alias)
LEFT JOIN catalog_tables USING (source_alias, source_schema, source_table)
WHERE reason IS NOT NULL
