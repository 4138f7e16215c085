-- Each base table's saved progress, if it has any.
SELECT source_alias, source_schema, source_table, id IS NOT NULL AS has_state,
       target_table, mode, incremental_column, last_value
FROM catalog_tables LEFT JOIN sync_state USING (source_alias, source_schema, source_table)
WHERE table_type = 'BASE TABLE'
